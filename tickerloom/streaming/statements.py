"""Streaming queries on the statement feed: KPI cards and restatement alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numbers import as_money, fits_money
from tickerloom.functions.sql import literals, aliased_columns
from tickerloom.operators.keyed import last_per_key, salted_join
from tickerloom.operators.ordered import BlockSpec, id_block, with_previous
from tickerloom.plans import feeds
from tickerloom.plans.feeds import FIGURE_KEY, RESPONSE_ORDER
from tickerloom.plans.reports import NET_MARGIN
from tickerloom.schema import MONEY, STATEMENT_FEED
from tickerloom.sources.partitioned import DEFAULT_BUCKETS, PartitionedTable
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import MicroBatch, read_landing_stream, start

KPI_CARDS = "kpi_cards"
KPI_CARD_CANDIDATES = "kpi_card_candidates"
RESTATEMENT_ALERTS = "restatement_alerts"
LAST_SEEN_FIGURES = "last_seen_figures"

_CELL_ORDER = ("line_id", "cell_no")
# One candidate per response and period. A ticker's card is its latest candidate with non-null revenue.
_CANDIDATE_KEY = ["ticker", "period_date", *RESPONSE_ORDER]
_CARD_FIGURES = ("revenue", "net_income")


def start_latest_kpi(
    store: Store,
    landing_dir: str,
    *,
    every: str | None = None,
    max_files: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that maintains one KPI card per ticker.

    A card holds the latest annual revenue and the net margin from the same response. A response's
    lines may span batches, so a stateful aggregation combines its figures. Each batch compares its
    updated candidates with the existing cards. The candidate log is read for a fallback only when
    a late-arriving line invalidates the revenue on an existing card.
    """
    cards = PartitionedTable(store[KPI_CARDS], ["ticker"], buckets=buckets)
    candidate_log = store[KPI_CARD_CANDIDATES]

    def process_batch(batch: MicroBatch) -> None:
        candidates = updates = batch.hold(batch.rows)
        batch.append(
            candidate_log,
            updates.selectExpr("*", f"{candidate_log.version} AS entry_no"),
        )
        partitions = cards.partitions_of(updates)
        if cards.table.exists:
            existing_cards = cards.read(partitions).select(updates.columns)
            candidates = existing_cards.join(
                updates, _CANDIDATE_KEY, "left_anti"
            ).unionByName(updates)
            invalidated = existing_cards.join(
                updates.filter("revenue IS NULL"), _CANDIDATE_KEY, "left_semi"
            )
            invalidated = invalidated.filter("revenue IS NOT NULL").select("ticker")
            if not invalidated.isEmpty():
                history = salted_join(
                    candidate_log.read(),
                    invalidated,
                    ["ticker"],
                    "fetch_id",
                    "left_semi",
                )
                fallback_candidates = last_per_key(
                    history, _CANDIDATE_KEY, ["entry_no"]
                ).drop("entry_no")
                candidates = candidates.unionByName(fallback_candidates)
        batch.merge(cards, _select_best_cards(candidates), partitions)

    lines = feeds.parse_statement_lines(
        read_landing_stream(store.spark, landing_dir, STATEMENT_FEED, max_files)
    )
    return start(
        store, KPI_CARDS, _extract_card_candidates(lines), process_batch, every
    )


def read_kpi_cards(store: Store) -> DataFrame:
    """Return the current KPI cards, excluding rows with null revenue."""
    return store[KPI_CARDS].read().filter("revenue IS NOT NULL").drop("run_date")


def _extract_card_candidates(lines: DataFrame) -> DataFrame:
    kpi_lines = lines.filter(
        f"period_type = 'annual' AND measure IN ({literals(_CARD_FIGURES)})"
    )
    first_amount_exprs = {
        name: f"min(IF(measure = '{name}', struct(line_id, cell_no, amount), NULL)).amount"
        for name in _CARD_FIGURES
    }
    figures = (
        feeds.explode_cells(kpi_lines)
        .groupBy(*_CANDIDATE_KEY)
        .agg(*aliased_columns(**first_amount_exprs))
    )
    return figures.select(
        *_CANDIDATE_KEY,
        *aliased_columns(**{name: as_money(name) for name in _CARD_FIGURES}),
    )


def _select_best_cards(candidates: DataFrame) -> DataFrame:
    """Return the latest candidate per ticker, preferring those with non-null revenue.

    A result with null revenue acts as a tombstone for the ticker's previous card.
    """
    flagged = candidates.selectExpr("*", "revenue IS NOT NULL AS is_usable")
    best_candidates = last_per_key(
        flagged, ["ticker"], ["is_usable", *_CANDIDATE_KEY[1:]]
    )
    return best_candidates.selectExpr(
        *_CANDIDATE_KEY, *_CARD_FIGURES, f"{NET_MARGIN} AS net_margin_pct"
    )


def start_restatement_alerts(
    store: Store,
    landing_dir: str,
    *,
    every: str | None = None,
    max_files: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that appends to ``RESTATEMENT_ALERTS`` whenever a reported amount changes.

    Lines must arrive in ``line_id`` order; redelivered lines are deduplicated by ID. The last seen
    amounts are partitioned by year and ticker, and each batch reads only the affected partitions.
    """
    state_table = PartitionedTable(
        store[LAST_SEEN_FIGURES], FIGURE_KEY, "period_date", buckets
    )

    def process_batch(batch: MicroBatch) -> None:
        observations = batch.hold(
            feeds.explode_cells(batch.rows.distinct())
            .filter(fits_money("amount"))
            .selectExpr(*_CELL_ORDER, *FIGURE_KEY, f"{as_money('amount')} AS amount")
        )
        partitions = state_table.partitions_of(observations)
        if state_table.table.exists:
            previous_state = state_table.read(partitions).selectExpr(
                *FIGURE_KEY, "line_id AS seen_line", "amount AS seen_amount"
            )
            joined = salted_join(
                observations, previous_state, FIGURE_KEY, "line_id", "left"
            )
            new_observations = joined.filter(
                "seen_line IS NULL OR line_id > seen_line"
            ).drop("seen_line")
            observations = batch.hold(new_observations)
        else:
            observations = observations.selectExpr(
                "*", f"CAST(NULL AS {MONEY}) AS seen_amount"
            )
        # Commit alerts before updating the state: a replay needs the old state to recompute them.
        batch.append(store[RESTATEMENT_ALERTS], _detect_restatements(observations))
        latest_figures = last_per_key(
            observations.drop("seen_amount"), FIGURE_KEY, _CELL_ORDER
        )
        batch.merge(state_table, latest_figures, partitions)

    lines = feeds.select_measure_lines(
        read_landing_stream(store.spark, landing_dir, STATEMENT_FEED, max_files)
    )
    return start(store, RESTATEMENT_ALERTS, lines, process_batch, every)


def _detect_restatements(observations: DataFrame) -> DataFrame:
    # Compute the lag in blocks so that a skewed figure key is not processed by a single task.
    lagged = with_previous(
        observations,
        FIGURE_KEY,
        _CELL_ORDER,
        BlockSpec(id_block("line_id")),
        "amount",
        "just_before",
    )
    return lagged.selectExpr(
        *_CELL_ORDER,
        *FIGURE_KEY,
        "coalesce(just_before, seen_amount) AS old_amount",
        "amount AS new_amount",
    ).filter("old_amount <> new_amount")
