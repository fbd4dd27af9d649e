"""Process requests in rounds, so that an interruption loses at most the current round.

A round ends at its deadline, and a slow host's unsent requests carry over to the next round. Hosts
therefore never block each other, and no request is lost.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from hearthset.functions.urls import extract_url_host
from hearthset.operators.dedup import last_per_key
from hearthset.operators.fetching import HOST_SCHEMA, Fetcher, PolitenessPolicy
from hearthset.operators.host_queues import HostQueues
from hearthset.operators.joins import salted_join
from hearthset.sources.dataset import DatasetFolder
from hearthset.workspace import (
    ScratchTables,
    observe_count,
    materialize,
    read_if_present,
    temporary,
    temporary_folder,
)

_HAS_ACTIVE_STATE = "stop_reason IS NOT NULL OR not_before > unix_timestamp() OR n_silences + n_refusals > 0"


class Crawler:
    """Sends requests in rounds and persists per-host rate limit state across rounds and runs.

    In the dataset, ``hosts/<name>`` stores each host's backoff time, and ``pending/<name>`` stores the
    requests that the last run could not send, with the reason in ``error``.
    """

    def __init__(
        self,
        dataset: DatasetFolder,
        name: str,
        fetcher: Fetcher,
        politeness: PolitenessPolicy,
    ):
        self.dataset = dataset
        self.politeness = politeness
        self._name = name
        self._network = fetcher
        self._was_idle = False
        saved_states = read_if_present(
            dataset.spark, dataset.path(f"hosts/{name}"), HOST_SCHEMA
        )
        self._hosts = saved_states.selectExpr(
            "host",
            "not_before",
            "string(NULL) AS stop_reason",
            "0 AS n_silences",
            "0 AS n_refusals",
        )

    @contextmanager
    def round(self, requests: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Send ``requests``, which need a ``url`` column, and yield the results and the unsent count.

        An unsent request has an ``error`` if its host is stopped, and none if it missed the round's deadline.
        """
        with_host = requests.drop("host").selectExpr(
            "*", f"{extract_url_host('url')} AS host"
        )
        with_host = with_host.join(self._hosts, "host", "left")
        if self._was_idle:
            # Tasks never wait past their deadline, so sleep on the driver when all hosts are backing off.
            earliest_start = with_host.selectExpr(
                "min(IF(stop_reason IS NULL, coalesce(not_before, 0), 0))"
            ).first()[0]
            time.sleep(
                min(
                    max(0.0, (earliest_start or 0) - time.time()),
                    self.politeness.longest_wait_seconds,
                )
            )
        lazy_results, n_unsent = observe_count(
            self._network(with_host), "fetched_at IS NULL"
        )
        lazy_results, n_results = observe_count(lazy_results)
        with temporary(lazy_results) as results:
            yield results, n_unsent()
            self._was_idle = n_unsent() == n_results()
            self._remember(results)

    def work_off(
        self,
        requests: DataFrame,
        write_attempts: Callable[[DataFrame], object],
        group_key: str = "url",
    ) -> DataFrame:
        """Send all ``requests``, call ``write_attempts`` after each round, and return the requests still pending.

        Requests with the same ``group_key`` value are scheduled in the same round.
        """
        spark = self.dataset.spark
        columns = [*requests.columns, "error"]
        batch_size = self.politeness.requests_per_round
        round_size = (
            spark.sparkContext.defaultParallelism
            * self.politeness.threads_per_task
            * batch_size
        )
        with ExitStack() as cleanup:
            blocked_path = f"{cleanup.enter_context(temporary_folder(spark))}/rows"
            scratch = ScratchTables()
            cleanup.callback(scratch.clear)
            with_host = requests.selectExpr("*", f"{extract_url_host('url')} AS host")
            queues = HostQueues(scratch, with_host, group_key, batch_size, round_size)
            while (round_requests := queues.take(self._stopped())) is not None:
                with self.round(round_requests) as (results, n_unsent):
                    write_attempts(results.filter("fetched_at IS NOT NULL"))
                    unsent = results.filter("fetched_at IS NULL")
                    queues.carry_over(unsent.filter("error IS NULL"))
                    if n_unsent:
                        unsent.filter("error IS NOT NULL").select(
                            columns
                        ).write.parquet(blocked_path, mode="append")
            unscheduled = salted_join(
                queues.never_taken(), self._stopped(), ["host"]
            ).select(columns)
            return materialize(
                unscheduled.union(
                    read_if_present(spark, blocked_path, unscheduled.schema)
                )
            )

    def keep_pending(self, requests: DataFrame) -> DataFrame:
        """Overwrite the pending requests table and report its row count."""
        pending, n_pending = observe_count(requests)
        saved = self.dataset.save(f"pending/{self._name}", pending)
        self.dataset.report_figures(f"pending/{self._name}", n_pending=n_pending())
        return saved

    def _stopped(self) -> DataFrame:
        return self._hosts.filter("stop_reason IS NOT NULL").selectExpr(
            "host", "stop_reason AS error"
        )

    def _remember(self, results: DataFrame) -> None:
        """Persist each host's latest state. Unsent requests hold the state as of the end of the round."""
        updates = results.selectExpr(
            *self._hosts.columns,
            "coalesce(double(fetched_at), double('inf')) AS known_at",
        )
        latest = last_per_key(
            self._hosts.selectExpr("*", "0D AS known_at").union(updates),
            ["host"],
            ["known_at"],
        )
        with temporary(
            latest.filter(_HAS_ACTIVE_STATE).select(self._hosts.columns)
        ) as hosts:
            self._hosts = self.dataset.save(f"hosts/{self._name}", hosts)
