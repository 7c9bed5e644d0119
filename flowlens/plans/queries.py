"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds ``bank_tx``, ``contract_ref``, ``customer_profile``,
``client_upload``, ``monthly_ledger`` and ``exog_monthly`` as Parquet.
Jobs that write tables (ingestion, publishing, incremental refresh) write
under :func:`flowlens.sources.tables.output_root` and return what they wrote.

Within one Spark session the engine stages of a folder are shared
(:func:`shared_run`), so asking for several outputs of one run computes the
clean feed and the transfer matching once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT_CONFIG, ForecastConfig
from flowlens.operators import decompose as dec
from flowlens.operators import forecast as fc
from flowlens.operators import monthly as mon
from flowlens.operators import outliers as out
from flowlens.operators import quality as qual
from flowlens.operators import recurrence as rec
from flowlens.operators import report as rep
from flowlens.operators import segments as seg
from flowlens.operators import selection
from flowlens.operators import transfers as tr
from flowlens.operators import trace
from flowlens.operators.contested import contested_legs
from flowlens.operators.enrich import counterparty_tokens
from flowlens.plans.engine import FlowRun
from flowlens.sources import contracts as crf
from flowlens.sources import feed
from flowlens.sources import upload as upl
from flowlens.sources.tables import fresh_folder, materialise, named_folder, path_exists, read_table, table_versions
from flowlens.operators.custom import seasonal_naive
from flowlens.operators.enrich import enrich_with_contracts
from flowlens.operators.iforest import isolation_forest
from flowlens.operators.panel import panel_ridge_forecast
from flowlens.sources.sinks import publish
from flowlens.sources.sinks import publish_forecasts as publish_fc
from flowlens.sources.sinks import write_results

# Defaults of the restatement audit and of the run for customers with changed contracts.
RESTATED_SINCE = CONTRACTS_CHANGED_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

_RUNS: dict[tuple, FlowRun] = {}


def shared_run(spark: SparkSession, tables_dir: str, config: ForecastConfig = DEFAULT_CONFIG) -> FlowRun:
    """The engine run of ``tables_dir`` in this session, built on first use and
    again when the tables have changed."""
    key = (spark.sparkContext.applicationId, tables_dir, table_versions(spark, tables_dir), config)
    run = _RUNS.get(key)
    if run is None:
        run = FlowRun(spark, tables_dir, config)
        _RUNS[key] = run
    return run


def _run_with_texts(spark: SparkSession, tables_dir: str) -> FlowRun:
    """The shared run, for jobs that read whole clean rows beside flows: with the
    clean feed written first, the flows come from it instead of a second pass."""
    run = shared_run(spark, tables_dir)
    run.clean
    return run


def forget_runs() -> None:
    """Drop the shared runs (their checkpoints stay where the session put them)."""
    _RUNS.clear()


# ---------------------------------------------------------------- ingestion
def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean feed, the quarantine table and the counts of lines read,
    rejected, repeated and kept; return the clean table."""
    clean_path = fresh_folder(spark, "clean_feed")
    report = feed.ingest_transactions(
        spark, read_table(spark, tables_dir, "bank_tx"), clean_path, clean_path + "_quarantine"
    )
    counts = [(report.read, report.rejected, report.duplicate, report.kept)]
    schema = "read bigint, rejected bigint, duplicate bigint, kept bigint"
    spark.createDataFrame(counts, schema).write.parquet(clean_path + "_counts")
    return spark.read.parquet(report.clean_path)


def ingest_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid contract rows and merge current versions into the
    contract table kept for this input folder."""
    path = named_folder(spark, "contracts", tables_dir)
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    raw = read_table(spark, tables_dir, "contract_ref")
    report = crf.ingest_contracts(spark, raw, path, path + "_quarantine", existing)
    return spark.read.parquet(report.table_path)


def validate_utf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validate_utf(read_table(spark, tables_dir, "bank_tx"))


def validate_crf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crf.validate_crf(read_table(spark, tables_dir, "contract_ref"))


def normalize_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upl.normalize_upload(read_table(spark, tables_dir, "client_upload"))


def signed_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed amount from the direction, repairing unsigned debits."""
    clean = shared_run(spark, tables_dir).clean
    signed = F.when(F.col("direction") == "CREDIT", F.abs("amount")).otherwise(-F.abs("amount"))
    return clean.select(
        "account_id",
        "tx_id",
        "month_key",
        "amount",
        "direction",
        signed.alias("signed_amount"),
        (signed != F.col("amount")).alias("sign_mismatch"),
    )


# Reference SQL (DuckDB): signed amounts of the clean feed.
SIGNED_AMOUNT_SQL = f"""
WITH clean AS ({feed.CLEAN_FEED_SQL})
SELECT account_id, tx_id, month_key, amount, direction,
  CASE WHEN direction = 'CREDIT' THEN abs(amount) ELSE -abs(amount) END AS signed_amount,
  (CASE WHEN direction = 'CREDIT' THEN abs(amount) ELSE -abs(amount) END) <> amount AS sign_mismatch
FROM clean
"""


def data_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.data_check(shared_run(spark, tables_dir).clean)


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).quality


def dq_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.dq_contract(
        read_table(spark, tables_dir, "bank_tx"),
        read_table(spark, tables_dir, "customer_profile"),
        DEFAULT_CONFIG.as_of,
    )


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each customer's delivery is fit for forecasting under each quality preset."""
    return qual.quality_gate(
        read_table(spark, tables_dir, "bank_tx"), read_table(spark, tables_dir, "customer_profile"), DEFAULT_CONFIG.as_of
    )


def contract_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.contract_stats(read_table(spark, tables_dir, "bank_tx"))


def month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.month_gaps(shared_run(spark, tables_dir).clean)


def extract_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counterparty_tokens(shared_run(spark, tables_dir).clean)


def contracts_ending_soon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crf.contracts_ending_soon(shared_run(spark, tables_dir).contracts, DEFAULT_CONFIG.as_of)


# ---------------------------------------------------------------- transfers
def _marks(spark, tables_dir, method):
    return shared_run(spark, tables_dir).transfer_marks.filter(F.col("method") == method)


def transfer_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marks(spark, tables_dir, tr.METHOD_LINK)


def transfer_by_amount_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marks(spark, tables_dir, tr.METHOD_AMOUNT_DATE)


def transfer_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marks(spark, tables_dir, tr.METHOD_CATEGORY)


def detect_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).marked.select(
        "account_id",
        "tx_id",
        "customer_id",
        "month_key",
        "amount",
        "is_internal_transfer",
        "transfer_match_id",
        "transfer_detection_method",
    )


def transfer_contested_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer legs with several possible partners, in the transaction feed
    and in the cash-pooling feed, each a feed of its own."""
    tolerance = DEFAULT_CONFIG.date_tolerance_days
    pooled = materialise(feed.clean_feed(read_table(spark, tables_dir, "pool_tx")), "clean-pool")
    found = [
        contested_legs(spark, clean, tolerance).select(F.lit(name).alias("feed"), "*")
        for name, clean in (("bank_tx", shared_run(spark, tables_dir).clean), ("pool_tx", pooled))
    ]
    return found[0].unionByName(found[1])


def net_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_with_texts(spark, tables_dir)
    internal = run.marked.where("is_internal_transfer").select("account_id", "tx_id")
    return run.clean.join(internal, ["account_id", "tx_id"], "left_anti").select(
        "customer_id",
        "account_id",
        "tx_id",
        "tx_date",
        "amount",
        "currency",
        "direction",
        "category",
        "description_raw",
        "is_recurring_flag",
        "is_variable_amount",
        "counterparty_key",
        "month_key",
        "ingest_seq",
    )


def netting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).netting


def enrich_crf(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shared_run(spark, tables_dir)
    return enrich_with_contracts(run.clean, run.contracts)


# ---------------------------------------------------------------- monthly
def monthly_necf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).monthly


def restated_months(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RESTATED_SINCE) -> DataFrame:
    """Months whose net flow has changed since ``as_of`` because rows arrived
    late: the whole run repeated on the rows known then, compared with today's."""
    known = read_table(spark, tables_dir, "bank_tx").filter(F.col("ingest_ts") < F.lit(as_of))
    then = FlowRun(spark, tables_dir, bank_tx=known).monthly
    return mon.restated_months(then, shared_run(spark, tables_dir).monthly, f"{as_of:%Y-%m}")


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by behaviour: retail, SME or corporate."""
    run = shared_run(spark, tables_dir)
    return seg.customer_segments(seg.customer_features(run.clean, run.tagged, run.monthly))


def necf_3m_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.trailing_mean(shared_run(spark, tables_dir).monthly).select(
        "customer_id", "month_key", "necf", "necf_3m_avg"
    )


def necf_3m_avg_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.trailing_mean(shared_run(spark, tables_dir).ledger, strict=True).select(
        "customer_id", "month_key", "necf", "necf_3m_avg"
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.train_test_split(shared_run(spark, tables_dir).monthly, DEFAULT_CONFIG.test_size)


def future_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.future_months(shared_run(spark, tables_dir).monthly, DEFAULT_CONFIG.horizon)


def monthly_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals as the accuracy suite measures them: all clean rows but the
    two transfer categories, tagged by the recurrence rules, no pairing."""
    run = shared_run(spark, tables_dir)
    rows = mon.actuals_rows(run.clean)
    patterns = rec.discover_patterns(rows)
    tagged = rec.apply_recurrence(rows, patterns, run.config.min_pattern_confidence)
    return mon.monthly_actuals(tagged)


# ---------------------------------------------------------------- recurrence
def recurring_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.recurring_by_category(shared_run(spark, tables_dir).external)


def recurring_by_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.recurring_by_counterparty(shared_run(spark, tables_dir).external)


def recurring_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.recurring_by_amount(shared_run(spark, tables_dir).external)


def discover_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).patterns


def apply_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).tagged.select(
        "account_id",
        "tx_id",
        "customer_id",
        "month_key",
        "amount",
        "is_recurring_flag",
        "is_recurring_discovered",
        "recurrence_detection_source",
    )


def recurrence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.recurrence_summary(shared_run(spark, tables_dir).tagged)


# ---------------------------------------------------------------- decomposition
def recurring_mask_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).mask_choice


def decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).decomposed


def decomposition_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decomposition_violations(shared_run(spark, tables_dir).decomposed)


def decomposition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decomposition_summary(shared_run(spark, tables_dir).decomposed)


def level_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.level_shift(shared_run(spark, tables_dir).decomposed)


def trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.trend_slope(shared_run(spark, tables_dir).decomposed)


def deterministic_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).projection


def decompose_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decompose_approx(shared_run(spark, tables_dir).ledger)


# ---------------------------------------------------------------- outliers
def _flags(spark, tables_dir, method):
    d = shared_run(spark, tables_dir).decomposed
    return out.detect(d, method, DEFAULT_CONFIG.outlier_threshold).select(
        "customer_id", "month_key", "residual", "is_outlier", "outlier_score"
    )


def outlier_mzscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir, "mzscore")


def outlier_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir, "zscore")


def outlier_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir, "iqr")


def outlier_iforest(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = shared_run(spark, tables_dir).decomposed
    return isolation_forest(d).select("customer_id", "month_key", "residual", "is_outlier", "outlier_score", "detector")


def _treatment(spark, tables_dir, name):
    flagged = out.mzscore(shared_run(spark, tables_dir).decomposed, "residual", DEFAULT_CONFIG.outlier_threshold)
    return out.TREATMENTS[name](flagged).select(
        "customer_id", "month_key", "residual_original", "residual_clean", "is_outlier", "treatment_tag"
    )


def treat_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _treatment(spark, tables_dir, "median")


def treat_rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _treatment(spark, tables_dir, "rolling_median")


def treat_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _treatment(spark, tables_dir, "capped")


def treat_winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _treatment(spark, tables_dir, "winsorize")


def treat_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).treated


def outlier_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).outliers


def treat_median_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out.ledger_median_treatment(shared_run(spark, tables_dir).ledger, DEFAULT_CONFIG.outlier_threshold)


# ---------------------------------------------------------------- forecasting
def forecast_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).naive


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).metrics


def _fit(spark, tables_dir, model, with_exog=False):
    run = shared_run(spark, tables_dir)
    cfg = run.config
    return fc.fit_model(run.treated, model, cfg.horizon, cfg.z, run.exog if with_exog else None)


def forecast_holt_winters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, "holt_winters")


def forecast_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, "sarima")


def forecast_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, "arima")


def forecast_sarimax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, "sarimax", with_exog=True)


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).candidates


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).selected


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shared_run(spark, tables_dir)
    return fc.selection_summary(run.candidates, run.selected)


def model_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.model_fallback(shared_run(spark, tables_dir).treated, DEFAULT_CONFIG.test_size)


def known_future_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).delta


def recompose_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_run(spark, tables_dir).recomposed


def residual_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.residual_features(shared_run(spark, tables_dir).treated)


def forecast_panel_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_ridge_forecast(fc.residual_features(shared_run(spark, tables_dir).treated))


def custom_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user model plugged in per customer, here a seasonal-naive one (same
    month last year, else the last value), beside the built-in models."""
    run = shared_run(spark, tables_dir)
    rows = fc.fit_model(run.treated, "custom", run.config.horizon, run.config.z, custom=seasonal_naive)
    for model in ("holt_winters", "sarima", "arima"):
        rows = rows.unionByName(fc.fit_model(run.treated, model, run.config.horizon, run.config.z))
    return rows


def configured_selection(spark: SparkSession, tables_dir: str, settings: str = "{}") -> DataFrame:
    """Model selection by JSON settings, with a user model among the candidates."""
    chosen = selection.SelectionSettings.from_json(settings)
    return selection.configured_selection(
        shared_run(spark, tables_dir).treated, chosen, {"seasonal_naive": selection.seasonal_naive}
    )


def trace_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every delivered line to the figure it ends in."""
    run = shared_run(spark, tables_dir)
    return trace.trace_lines(run.bank_tx, trace.line_ends(run.marked, run.tagged, run.mask_choice, run.treated))


def configured_run(spark: SparkSession, tables_dir: str, settings: str = "{}") -> DataFrame:
    """The whole engine under JSON settings: every customer's winning model goes
    into its total forecast.  Writes the forecasts and one audit record per customer."""
    chosen = selection.RunSettings.from_json(settings)
    base = _run_with_texts(spark, tables_dir)
    config = chosen.config()
    run = base if config == base.config else FlowRun(spark, tables_dir, config, clean=base.clean, contracts=base.contracts)
    compared = materialise(
        selection.compare_models(run.treated, chosen, {"seasonal_naive": selection.seasonal_naive}), "compared"
    )
    residual = materialise(selection.winning_forecast(compared, run.treated, run.naive, config.z), "winning")
    totals = fc.recompose(residual.drop("model"), run.projection, run.delta)
    columns = [c for c in totals.columns if c not in ("customer_id", "month_key", "h")]
    forecasts = totals.join(residual.select("customer_id", "h", "model"), ["customer_id", "h"]).select(
        "customer_id", "month_key", "h", "model", *columns
    )
    facts = enrich_with_contracts(run.clean, run.contracts, keep=("customer_id",))
    folder = fresh_folder(spark, "configured_run")
    publish(forecasts, selection.run_audit(forecasts, compared, facts, run.outliers, run.netting), folder)
    return spark.read.parquet(os.path.join(folder, "forecasts")).select(*forecasts.columns)


def forecast_selected(spark: SparkSession, tables_dir: str, customers: list[str] | None = None) -> DataFrame:
    """Forecast only the listed customers, by default those whose current
    contract versions were issued lately; same rows as in a run over everyone."""
    run = shared_run(spark, tables_dir)
    if customers is None:
        chosen = run.contracts.filter(F.col("updated_at") >= F.lit(CONTRACTS_CHANGED_SINCE))
    else:
        chosen = spark.createDataFrame([(c,) for c in customers], "customer_id string")
    return FlowRun(spark, tables_dir, run.config, clean=run.flow_rows, contracts=run.contracts, customers=chosen).recomposed


# ---------------------------------------------------------------- reports
def confidence_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_with_texts(spark, tables_dir)
    return rep.confidence_level(run.monthly, run.quality, run.metrics)


def confidence_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_with_texts(spark, tables_dir)
    return rep.confidence_breakdown(run.monthly, run.quality, run.metrics, run.recomposed)


def forecast_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_with_texts(spark, tables_dir)
    conf = rep.confidence_level(run.monthly, run.quality, run.metrics)
    return rep.forecast_digest(run.recomposed, run.metrics, conf, run.outliers, run.netting)


def report_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shared_run(spark, tables_dir)
    return rep.report_long(run.treated, run.recomposed)


def history_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shared_run(spark, tables_dir)
    return rep.history_and_forecast(run.monthly, run.recomposed)


def _payload(run: FlowRun) -> DataFrame:
    selection = fc.selection_summary(run.candidates, run.selected)
    conf = rep.confidence_breakdown(run.monthly, run.quality, run.metrics, run.recomposed)
    return rep.forecast_payload(
        selection,
        dec.decomposition_summary(run.decomposed),
        run.netting,
        run.outliers,
        rec.recurrence_summary(run.tagged),
        run.recomposed_selected,
        conf,
        run.quality,
        run.table("customer_profile"),
    )


def forecast_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payload(_run_with_texts(spark, tables_dir))


def forecast_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shared_run(spark, tables_dir)
    selection = fc.selection_summary(run.candidates, run.selected)
    return rep.forecast_facts(selection, run.netting, run.outliers, run.delta, run.metrics)


# ---------------------------------------------------------------- whole runs
def forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole engine run: forecasts of each customer's selected model, with
    the audit payload written as JSON beside them; returns the forecasts."""
    run = _run_with_texts(spark, tables_dir)
    folder = fresh_folder(spark, "forecast_run")
    forecasts = run.recomposed_selected
    publish(forecasts, _payload(run).select("customer_id", "payload_json"), folder)
    return spark.read.parquet(os.path.join(folder, "forecasts")).select(*forecasts.columns)


def forecast_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole forecast for the customers of a client export."""
    feed_rows = upl.upload_as_feed(read_table(spark, tables_dir, "client_upload"))
    run = FlowRun(spark, tables_dir, DEFAULT_CONFIG, bank_tx=feed_rows)
    return run.recomposed_selected


def publish_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the naive-model forecasts and outlier audit records, replacing
    only this run's customers; returns their rows as published."""
    run = shared_run(spark, tables_dir)
    folder = named_folder(spark, "published", tables_dir)
    publish_fc(run.recomposed, run.outliers, folder)
    published = spark.read.schema(run.recomposed.schema).parquet(os.path.join(folder, "forecasts"))
    customers = run.recomposed.select("customer_id").distinct()
    return published.join(customers, "customer_id", "left_semi").select(run.recomposed.columns)
