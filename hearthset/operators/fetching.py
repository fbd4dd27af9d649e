"""Sending one round of requests from all executors without overrunning any host.

Within a round, one task has all of a host's requests. Its pace therefore depends neither on the
number of tasks nor on when they run, and whatever the host asks for holds for all its requests.
``crawling`` keeps a round, and its share of any host, small.
"""

import heapq
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException, InvalidURL
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthset.functions.sql import exprs
from hearthset.sources.http import RequestNotSentError, Response
from hearthset.workspace import ship_package

# What is known of a host: the epoch second before which it is not to be asked, why it is left alone, if so,
# and how often in a row it has not answered or has refused.
HOST_SCHEMA = (
    "host string, not_before double, stop_reason string, n_silences int, n_refusals int"
)

RESULT_SCHEMA = "status int, content_type string, content binary, final_url string, error string, fetched_at timestamp"

_RESULTS_PER_BATCH = 16
_MAX_BACKOFF_EXPONENT = 5
_FAST_RESPONSE_SECONDS = 0.1

# A new order in every run, so that a few refused URLs cannot keep blocking the rest of their host.
_RANDOM_ORDER = ("xxhash64(url, current_timestamp())",)

RequestSender = Callable[[dict, float], Response]

# Takes requests with a ``url`` and the columns of HOST_SCHEMA, updates those, and adds RESULT_SCHEMA.
Fetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PolitenessPolicy:
    """How hard hosts may be pressed. No setting drops a request: what is not sent stays pending."""

    pause_seconds: float = 1.0
    timeout_seconds: float = 15.0
    # A host is left alone for the rest of the run after this many refusals or failures to answer in a row,
    # or if it asks for a longer wait.
    refusals_to_stop: int = 3
    silences_to_stop: int = 20
    longest_wait_seconds: float = 300.0
    # A host gets about this many further requests for each round, after which the answers are landed.
    requests_per_round: int = 100
    # No request starts later than this in a round. By default it is what a healthy host needs for its share.
    round_seconds: float | None = None
    connections_per_host: int = 1
    threads_per_task: int = 16

    @property
    def deadline_seconds(self) -> float:
        """``round_seconds``, or its default."""
        if self.round_seconds is not None:
            return self.round_seconds
        return self.requests_per_round * max(self.pause_seconds, _FAST_RESPONSE_SECONDS)


def make_fetcher(
    send: RequestSender,
    politeness: PolitenessPolicy,
    order: Sequence[str] = _RANDOM_ORDER,
) -> Fetcher:
    """The network that calls ``send`` for each request, host by host in ``order``.

    Every request keeps its row. Without an answer its status is null and ``error`` says why, and if it
    was never sent, so is ``fetched_at``. One for which the round was too short has no ``error`` either.
    Each action on the result sends the requests again.
    """

    def send_all(requests: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests.schema.toNullable(), *StructType.fromDDL(RESULT_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = _fetch_partition(batches, send, politeness)
            while rows := list(islice(results, _RESULTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        ship_package(requests.sparkSession)
        dealt = requests.repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "host"
        )
        return dealt.sortWithinPartitions(*exprs(*order)).mapInArrow(run, schema)

    return send_all


class _HostState:
    """One host's waiting requests and its pace. Only the thread that deals out turns touches it."""

    def __init__(self, politeness: PolitenessPolicy, known: dict):
        self.requests: deque[dict] = deque()
        self.not_before = known["not_before"] or 0.0
        self.stop_reason = known["stop_reason"]
        self.n_silences = known["n_silences"] or 0
        self.n_refusals = known["n_refusals"] or 0
        self._politeness = politeness
        self._was_let_in = False
        self._silence_seconds = politeness.timeout_seconds
        self._stop_if_put_off()

    def state(self) -> dict:
        """The columns of ``HOST_SCHEMA`` that change."""
        return {
            name: getattr(self, name)
            for name in ("not_before", "stop_reason", "n_silences", "n_refusals")
        }

    def has_turn_left(self, began: float, now: float) -> bool:
        """Whether a request fits into the round. A silent host is expected to take as long to fail as before."""
        expected_seconds = self._silence_seconds if self.n_silences else 0
        last_start = began + max(
            0.0, self._politeness.deadline_seconds - expected_seconds
        )
        return (
            bool(self.requests)
            and not self.stop_reason
            and max(now, self.not_before) <= last_start
        )

    def start(self) -> dict:
        """Take the next request, stamped with the present time."""
        now = time.time()
        self.not_before = now + self._politeness.pause_seconds
        return {
            **self.requests.popleft(),
            "fetched_at": datetime.fromtimestamp(now, UTC),
        }

    def finish(self, request: dict, answer: Future) -> dict | None:
        """The result of a request, or None if it never left and is waiting again."""
        try:
            response = answer.result()
        except (ValueError, InvalidURL):
            self.not_before -= self._politeness.pause_seconds
            result = {"error": "malformed address"}
        except RequestNotSentError as reason:
            self.requests.appendleft({**request, "fetched_at": None})
            self._count_refusal(str(reason))
            return None
        except (OSError, HTTPException) as error:
            self._count_silence(time.time() - request["fetched_at"].timestamp())
            # Only the kind of error is kept, since its text may quote a URL with a key.
            result = {"error": type(error).__name__}
        else:
            self._heed(response)
            result = response._asdict()
        return {**request, **result, **self.state()}

    def _heed(self, response: Response) -> None:
        self.n_silences = 0
        self.not_before = max(self.not_before, time.time() + response.retry_after)
        self._stop_if_put_off()
        if response.status == HTTPStatus.TOO_MANY_REQUESTS:
            self._count_refusal("too many requests")
        elif (
            response.status in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN)
            and not self._was_let_in
        ):
            self._count_refusal("access refused")
        else:
            self.n_refusals, self._was_let_in = 0, True

    def _stop_if_put_off(self) -> None:
        longest_backoff = self._politeness.pause_seconds * 2**_MAX_BACKOFF_EXPONENT
        if self.not_before - time.time() > max(
            self._politeness.longest_wait_seconds, longest_backoff
        ):
            self.stop_reason = "asked to come back later"

    def _count_silence(self, seconds: float) -> None:
        self.n_silences, self._silence_seconds = self.n_silences + 1, seconds
        backoff = self._politeness.pause_seconds * 2 ** min(
            self.n_silences, _MAX_BACKOFF_EXPONENT
        )
        self.not_before = max(self.not_before, time.time() + backoff)
        if self.n_silences >= self._politeness.silences_to_stop:
            self.stop_reason = "does not answer"

    def _count_refusal(self, reason: str) -> None:
        self.n_refusals += 1
        if self.n_refusals >= self._politeness.refusals_to_stop:
            self.stop_reason = reason


def _fetch_partition(
    batches: Iterator[pa.RecordBatch], send: RequestSender, politeness: PolitenessPolicy
) -> Iterator[dict]:
    """Send a task's share of a round, and then give back what is left of it."""
    hosts: dict[str, _HostState] = {}
    for batch in batches:
        for request in batch.to_pylist():
            if request["host"] not in hosts:
                hosts[request["host"]] = _HostState(politeness, request)
            hosts[request["host"]].requests.append(request)
    yield from _schedule_requests(list(hosts.values()), send, politeness)
    for host in hosts.values():
        yield from (
            {**request, "error": host.stop_reason, **host.state()}
            for request in host.requests
        )


def _schedule_requests(
    hosts: list[_HostState], send: RequestSender, politeness: PolitenessPolicy
) -> Iterator[dict]:
    """Give each free thread to the connection whose turn came first, until no more requests fit into the round.

    A pause takes no thread, and hosts that failed to answer share half of the threads.
    """
    began = now = time.time()
    idle = []
    held_back = deque()
    running = {}
    tickets = count()

    def line_up(host: _HostState) -> None:
        if host.has_turn_left(began, now):
            heapq.heappush(idle, (host.not_before, next(tickets), host))

    def can_start() -> bool:
        return bool(idle) and len(running) < politeness.threads_per_task

    for host in hosts * politeness.connections_per_host:
        line_up(host)
    with ThreadPoolExecutor(politeness.threads_per_task) as pool:
        while idle or running:
            while can_start() and idle[0][0] <= now:
                host = heapq.heappop(idle)[-1]
                n_silent = sum(other.n_silences > 0 for other, _ in running.values())
                if host.not_before > now or not host.has_turn_left(began, now):
                    line_up(host)
                elif host.n_silences and 2 * n_silent >= politeness.threads_per_task:
                    held_back.append(host)
                else:
                    request = host.start()
                    running[pool.submit(send, request, politeness.timeout_seconds)] = (
                        host,
                        request,
                    )
            answers = _wait_for_responses(
                running, max(0.0, idle[0][0] - time.time()) if can_start() else None
            )
            now = time.time()
            for answer in answers:
                host, request = running.pop(answer)
                if result := host.finish(request, answer):
                    yield result
                line_up(host)
                if held_back:
                    line_up(held_back.popleft())


def _wait_for_responses(
    running: dict[Future, tuple], seconds: float | None
) -> set[Future]:
    """Wait until a request ends or ``seconds`` have passed."""
    if not running:
        time.sleep(seconds or 0)
    return wait(running, seconds, FIRST_COMPLETED).done
