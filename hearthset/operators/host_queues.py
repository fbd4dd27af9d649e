"""Per-host crawl request queues that advance independently."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs
from hearthset.operators.joins import salted_join
from hearthset.workspace import ScratchTables, observe_count

# New hosts start only while the backlog of unsent requests would fill fewer rounds than this.
MAX_BACKLOG_ROUNDS = 4


class HostQueues:
    """Stores requests once in numbered batches (``lot``), with a cursor per ``host`` pointing to its next batch.

    Hosts start in cohorts of about ``round_size`` requests. Each started host dequeues one batch per round,
    unless its backlog already holds a full batch. A round therefore reads only the batches at the cursors and
    rewrites only the cursors and the backlog, regardless of queue length. All tables are owned by ``scratch``.
    """

    def __init__(
        self,
        scratch: ScratchTables,
        requests: DataFrame,
        together: str,
        batch_size: int,
        round_size: int,
    ):
        self._scratch = scratch
        self._lot_size = batch_size
        self._round_size = round_size
        requests, n_requests = observe_count(requests)
        requests = scratch.store(requests)
        self._n_cohorts = math.ceil(n_requests() / round_size)
        self._n_started = 0
        hosts = requests.groupBy("host").agg(
            *exprs(f"ceil(count(*) / {batch_size}) AS n_lots")
        )
        cohort_expr = (
            f"pmod(hash(host, 'cohort'), greatest(1, {self._n_cohorts} - n_lots + 1))"
        )
        hosts = hosts.selectExpr(
            "host", f"{cohort_expr} AS next_lot", f"{cohort_expr} + n_lots AS end_lot"
        )
        self._hosts = scratch.store(hosts.sortWithinPartitions("next_lot"))
        batched = salted_join(requests, self._hosts, ["host"]).selectExpr(
            *requests.columns,
            f"next_lot + pmod(hash({together}), end_lot - next_lot) AS lot",
        )
        self._lots = scratch.store(batched.orderBy("lot", together))
        self._cursors, self._carried, self._n_carried = (
            self._hosts.limit(0),
            self._lots.drop("lot").limit(0),
            0,
        )

    def take(self, stopped_hosts: DataFrame) -> DataFrame | None:
        """Dequeue the next round's requests, or return None if only requests for ``stopped_hosts`` remain."""
        while True:
            next_batches = self._advance(stopped_hosts)
            batch_ids = [
                batch_id
                for (batch_id,) in next_batches.select("lot").distinct().collect()
            ]
            if batch_ids or self._n_carried:
                dequeued = self._lots.filter(F.col("lot").isin(batch_ids)).join(
                    next_batches, ["host", "lot"], "semi"
                )
                return self._carried.unionByName(dequeued.drop("lot"))
            if self._n_started == self._n_cohorts:
                return None

    def carry_over(self, unsent: DataFrame) -> None:
        """Requeue the ``unsent`` requests from the last ``take`` for the next round."""
        backlog, n_backlog = observe_count(unsent.select(self._carried.columns))
        self._carried, self._n_carried = self._scratch.store(backlog), n_backlog()

    def never_taken(self) -> DataFrame:
        """Return the requests at or after each host's cursor."""
        with_cursor = salted_join(
            self._lots, self._cursors.select("host", "next_lot"), ["host"]
        )
        return with_cursor.filter("lot >= next_lot").select(self._carried.columns)

    def _advance(self, stopped_hosts: DataFrame) -> DataFrame:
        """Advance the cursor of every host that can accept more requests, and return the ``lot`` each one consumed."""
        cursors = self._cursors.select(self._hosts.columns).filter("next_lot < end_lot")
        if (
            self._n_started < self._n_cohorts
            and self._n_carried < MAX_BACKLOG_ROUNDS * self._round_size
        ):
            cursors = cursors.union(self._hosts.filter(f"next_lot = {self._n_started}"))
            self._n_started += 1
        backlogged_hosts = (
            self._carried.groupBy("host").count().filter(f"count >= {self._lot_size}")
        )
        blocked_hosts = (
            backlogged_hosts.select("host")
            .union(stopped_hosts.select("host"))
            .distinct()
            .selectExpr("host", "true AS is_held")
        )
        updated_cursors = cursors.join(blocked_hosts, "host", "left").selectExpr(
            "host",
            "next_lot + int(is_held IS NULL) AS next_lot",
            "end_lot",
            "is_held IS NULL AS has_moved",
        )
        self._cursors = self._scratch.store(updated_cursors)
        self._scratch.keep_only(self._hosts, self._lots, self._cursors, self._carried)
        return self._cursors.filter("has_moved").selectExpr(
            "host", "next_lot - 1 AS lot"
        )
