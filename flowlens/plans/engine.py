"""The forecasting run as a set of lazily built, shared DataFrames.

``FlowRun`` reads the input tables and exposes every stage of the
engine as a property.  Stages that are costly to recompute and read by several outputs (the
clean feed or its flow columns, each transfer-matching round, the transfer-marked feed, the
tagged external feed, the monthly, decomposed and treated month tables,
the fitted model candidates and the selected forecasts) are materialised once per
run as Parquet tables in the session's shared checkpoint folder: the rest
of the plan reads them instead of re-running ingestion or the iterative
transfer matching, and lineage stays short if an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT_CONFIG, ForecastConfig
from flowlens.operators.decompose import decompose, deterministic_projection, recurring_mask_choice
from flowlens.operators.forecast import (
    evaluate_models,
    known_drivers,
    forecast_metrics,
    known_future_delta,
    naive_forecast,
    recompose,
    select_model,
    winner_forecast,
)
from flowlens.operators.monthly import fill_months, ledger_months, monthly_necf
from flowlens.operators.outliers import outlier_records, treat_residual
from flowlens.operators.quality import quality_score
from flowlens.operators.recurrence import apply_recurrence, discover_patterns
from flowlens.operators.transfers import net_transfers, netting_summary, transfer_rules
from flowlens.sources import feed as feed_src
from flowlens.sources.contracts import current_contracts
from flowlens.sources.tables import materialise, read_table


#: What flow statistics need of a clean row; texts and side dates stay in the clean feed.
FLOW_COLUMNS = (
    "account_id",
    "tx_id",
    "customer_id",
    "ingest_seq",
    "month_key",
    "amount",
    "category",
    "counterparty_key",
    "is_recurring_flag",
)
#: What a whole run from clean rows to forecasts needs of them.
RUN_COLUMNS = (*FLOW_COLUMNS, "tx_date", "transfer_link_id")


class FlowRun:
    """All stages of one engine run over the tables in ``tables_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
        bank_tx: DataFrame | None = None,
        clean: DataFrame | None = None,
        contracts: DataFrame | None = None,
        customers: DataFrame | None = None,
    ) -> None:
        """``bank_tx``, ``clean`` and ``contracts`` replace the tables of the
        folder; ``customers`` (a column ``customer_id``) limits the run to these."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.config = config
        self._bank_tx = bank_tx
        self._clean = clean
        self._contracts = contracts
        self._customers = None if customers is None else customers.select("customer_id").distinct()

    # ---- inputs -------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == "bank_tx" and self._bank_tx is not None:
            return self._bank_tx
        return read_table(self.spark, self.tables_dir, name)

    @property
    def bank_tx(self) -> DataFrame:
        return self.table("bank_tx")

    def _materialise(self, df: DataFrame, name: str) -> DataFrame:
        return materialise(df, name)

    # ---- ingestion ------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        """The clean feed (of the run's customers), materialised once per run."""
        if self._customers is not None:
            return self._materialise(self._whole_feed.join(self._customers, "customer_id", "left_semi"), "clean-chosen")
        return self._whole_feed

    @cached_property
    def _whole_feed(self) -> DataFrame:
        if self._clean is not None:
            return self._clean
        return self._materialise(feed_src.clean_feed(self.bank_tx), "clean")

    @cached_property
    def flow_rows(self) -> DataFrame:
        """``RUN_COLUMNS`` of the clean feed, all that transfers, flows and forecasts read.

        A run that has the clean feed takes them from it; any other finds the
        first deliveries without sorting and moving the texts of every line.
        """
        if self._clean is None and self._customers is None and "_whole_feed" not in self.__dict__:
            return self._materialise(feed_src.clean_feed(self.bank_tx, columns=RUN_COLUMNS), "flow-rows")
        return self.clean.select(*RUN_COLUMNS)

    @cached_property
    def _legs(self) -> DataFrame:
        """Rows that transfer pairing needs: the run's own, and those of other
        customers that share a transfer link with them."""
        if self._customers is None:
            return self.flow_rows
        links = self.clean.select("transfer_link_id").where("transfer_link_id is not null").distinct()
        others = self._whole_feed.join(links, "transfer_link_id", "left_semi").join(self._customers, "customer_id", "left_anti")
        return self._materialise(self.clean.unionByName(others), "legs-chosen")

    @cached_property
    def contracts(self) -> DataFrame:
        if self._contracts is not None:
            return self._contracts
        return current_contracts(self.table("contract_ref"))

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger_months(self.table("monthly_ledger"))

    # ---- transfers ----------------------------------------------------
    @cached_property
    def transfer_marks(self) -> DataFrame:
        return transfer_rules(self.spark, self._legs, self.config.date_tolerance_days)

    @cached_property
    def marked(self) -> DataFrame:
        """The clean feed's ``FLOW_COLUMNS`` with transfer flags, written once: every
        flow statistic starts from it, so later plans begin at a table scan."""
        marks = self.transfer_marks.select(
            "account_id",
            "tx_id",
            "transfer_match_id",
            F.col("method").alias("transfer_detection_method"),
        )
        marked = self.flow_rows.select(*FLOW_COLUMNS).join(marks, ["account_id", "tx_id"], "left").withColumn(
            "is_internal_transfer", F.col("transfer_detection_method").isNotNull()
        )
        return self._materialise(marked, "marked")

    @cached_property
    def external(self) -> DataFrame:
        return net_transfers(self.marked)

    # ---- monthly --------------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return self._materialise(monthly_necf(self.external), "monthly")

    # ---- recurrence -------------------------------------------------------
    @cached_property
    def patterns(self) -> DataFrame:
        return self._materialise(discover_patterns(self.external), "patterns")

    @cached_property
    def tagged(self) -> DataFrame:
        rows = self.external.drop("counterparty_key")
        return self._materialise(apply_recurrence(rows, self.patterns, self.config.min_pattern_confidence), "tagged")

    # ---- decomposition --------------------------------------------------
    @cached_property
    def mask_choice(self) -> DataFrame:
        return recurring_mask_choice(self.tagged)

    @cached_property
    def decomposed(self) -> DataFrame:
        return self._materialise(decompose(self.tagged, self.mask_choice), "decomposed")

    @cached_property
    def projection(self) -> DataFrame:
        return deterministic_projection(self.decomposed)

    # ---- outliers ---------------------------------------------------------
    @cached_property
    def treated(self) -> DataFrame:
        cfg = self.config
        return self._materialise(
            treat_residual(self.decomposed, cfg.outlier_method, cfg.outlier_threshold, cfg.treatment), "treated"
        )

    @cached_property
    def model_input(self) -> DataFrame:
        """Treated months the models see: all of them, or each customer's
        latest ``lookback_max_months`` when that limit is set."""
        series = self.treated
        if self.config.fill_missing_months:
            series = fill_months(series)
        limit = self.config.lookback_max_months
        if limit is None:
            return series
        latest = Window.partitionBy("customer_id").orderBy(F.col("month_key").desc())
        return series.withColumn("_pos", F.row_number().over(latest)).filter(F.col("_pos") <= limit).drop("_pos")

    @cached_property
    def outliers(self) -> DataFrame:
        return outlier_records(self.treated)

    # ---- forecasting ------------------------------------------------------
    @cached_property
    def naive(self) -> DataFrame:
        return naive_forecast(self.model_input, self.config.horizon, self.config.z)

    @cached_property
    def metrics(self) -> DataFrame:
        return forecast_metrics(self.model_input, self.config.test_size, self.config.wmape_threshold)

    @cached_property
    def exog(self) -> DataFrame:
        return known_drivers(self.table("exog_monthly"))

    @cached_property
    def candidates(self) -> DataFrame:
        cfg = self.config
        return self._materialise(
            evaluate_models(self.model_input, cfg.horizon, cfg.test_size, cfg.z, self.exog), "candidates"
        )

    @cached_property
    def selected(self) -> DataFrame:
        return select_model(self.candidates, self.config.wmape_threshold)

    @cached_property
    def delta(self) -> DataFrame:
        return known_future_delta(self.monthly, self.contracts, self.config.horizon)

    @cached_property
    def recomposed(self) -> DataFrame:
        """Total forecast from the naive residual model (the fixed model of
        the reporting queries)."""
        return recompose(self.naive, self.projection, self.delta)

    @cached_property
    def recomposed_selected(self) -> DataFrame:
        """Total forecast from each customer's selected residual model."""
        residual = winner_forecast(self.candidates, self.selected, self.naive)
        totals = recompose(residual.drop("model"), self.projection, self.delta).join(
            residual.select("customer_id", "h", "model"), ["customer_id", "h"]
        )
        return self._materialise(totals, "forecasts")

    # ---- quality ------------------------------------------------------------
    @cached_property
    def quality(self) -> DataFrame:
        return quality_score(self.clean)

    @cached_property
    def netting(self) -> DataFrame:
        return netting_summary(self.marked)
