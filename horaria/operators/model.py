"""Learned and projected views: suggested client types and an hours forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.config import JobConfig
from horaria.functions.classify import classify_client
from horaria.functions.dates import trailing_months
from horaria.functions.text import normalize_text, strip_ws
from horaria.operators.history import monthly_hours_history
from horaria.operators.registry import name_key
from horaria.operators.rollups import contract_profile
from horaria.session import checkpoint_root
from horaria.sources.tables import Tables

TYPES = ["monthly", "package", "other"]


def client_features(t: Tables, cfg: JobConfig) -> DataFrame:
    """Per stripped client name: counts of project kinds and modalities, contract and logged hours."""
    p = t.projects.where(F.col("client").isNotNull())
    kind = normalize_text(F.col("kind"), lower=True)
    mod = normalize_text(F.col("modality"), lower=True)
    name = F.lower(F.coalesce(F.col("project_name"), F.lit("")))
    feats = p.groupBy(strip_ws(F.col("client")).alias("key")).agg(
        F.count(F.lit(1)).cast("double").alias("projects"),
        F.sum((kind == "mantencion").cast("double")).alias("kind_maint"),
        F.sum(kind.startswith("manten").cast("double")).alias("kind_maint_any"),
        F.sum((kind == "proyecto").cast("double")).alias("kind_project"),
        F.sum(mod.contains("paquete").cast("double")).alias("mod_package"),
        F.sum(name.contains("soporte").cast("double")).alias("name_support"),
        F.sum(name.contains("paquete").cast("double")).alias("name_package"),
        F.sum(F.col("status").isin(list(cfg.statuses)).cast("double")).alias("counted"),
        F.coalesce(F.max(F.col("contract_hours").cast("double")), F.lit(0.0)).alias("contract_max"),
        F.max("kind").alias("kind"), F.max("modality").alias("modality"))
    hours = (t.time_entries.where(F.col("scenario") == cfg.scenario).dropDuplicates(["entry_id"])
             .groupBy("project_id").agg(F.sum("hours").alias("h"))
             .join(p.select("project_id", strip_ws(F.col("client")).alias("key")), "project_id")
             .groupBy("key").agg(F.coalesce(F.sum("h").cast("double"), F.lit(0.0)).alias("logged")))
    return (feats.join(hours, "key", "left").fillna(0.0, ["logged"])
            .withColumn("rule_type", classify_client(F.col("kind"), F.col("modality"))))


FEATURES = ["projects", "kind_maint", "kind_maint_any", "kind_project", "mod_package", "name_support",
            "name_package", "counted", "contract_max", "logged"]


def labelled_clients(t: Tables, cfg: JobConfig) -> DataFrame:
    """Registry records with their client's features and a label from the stored type.

    ``label`` is 0, 1 or 2 for a stored ``monthly``, ``package`` or ``other``
    (any case, surrounding white space ignored) and NULL otherwise.  A record
    without projects has zeros for features, and the type that the jobs give such clients.
    """
    reg = t.registry.select("pos", "id", "name", "type", "auto_added", name_key(F.col("name")).alias("key"))
    stored = F.lower(normalize_text(F.col("type")))
    label = (F.when(stored == TYPES[0], 0.0).when(stored == TYPES[1], 1.0).when(stored == TYPES[2], 2.0)
             .otherwise(F.lit(None).cast("double")))
    return (reg.join(client_features(t, cfg), "key", "left").fillna(0.0, FEATURES)
            .fillna("other", ["rule_type"]).withColumn("label", label))


def type_pipeline():
    """Scaled features into Spark ML's multinomial logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.1, maxIter=50),
    ])


def suggested_types(model, data: DataFrame) -> DataFrame:
    """Score records with a fitted pipeline: suggested type and its probability."""
    names = F.array(*[F.lit(x) for x in TYPES])
    return model.transform(data).select(
        "pos", "id", "name", F.col("type").alias("stored_type"), "rule_type",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("suggested_type"),
        _max_probability().alias("confidence"))


def client_type_model(t: Tables, cfg: JobConfig) -> DataFrame:
    """Suggest a type for each auto-added record from a model trained on hand-set types.

    Labels are the stored types of records that no job created; features come
    from the client's projects and logged hours.  Training is Spark ML's
    multinomial logistic regression, so it runs on the executors.  It passes over
    its data many times, so the records are written out first and the entries read once.
    """
    checkpoint_root(t.spark)
    data = labelled_clients(t, cfg).checkpoint()
    auto = F.coalesce(F.col("auto_added"), F.lit(False))
    model = type_pipeline().fit(data.where(~auto & F.col("label").isNotNull()))
    return suggested_types(model, data.where(auto))


def _max_probability():
    from pyspark.ml.functions import vector_to_array
    return F.array_max(vector_to_array(F.col("probability")))


def hours_forecast(t: Tables, cfg: JobConfig, as_of: date, history_months: int = 12, horizon: int = 3) -> DataFrame:
    """Project each client's monthly logged hours ``horizon`` months ahead.

    A least-squares line over the last ``history_months`` complete months
    (months without hours count as zero) is extended to the coming months and
    floored at zero; the contract hours from the client's counted projects sit
    alongside.  Zero months add nothing to the sums of hours and of month
    times hours, and the sums over the months themselves are fixed by the
    window, so the line comes from one aggregation over the months that have
    hours: no grid of clients by months is built.
    """
    _, hi = trailing_months(as_of, 1)
    last_idx = (hi // 10000) * 12 + (hi // 100) % 100 - 1
    first_idx = last_idx - history_months + 1
    first_key = (first_idx // 12 * 100 + first_idx % 12 + 1) * 100
    hist = monthly_hours_history(t, cfg, (first_key, last_idx // 12 * 10000 + (last_idx % 12 + 1) * 100 + 99)).withColumn(
        "idx", (F.col("work_month") / 100).cast("int") * 12 + F.col("work_month") % 100 - 1)
    hist = hist.where(F.col("idx").between(first_idx, last_idx))
    # x counts months from the window's first month: 0 .. n - 1.
    n = history_months
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    den = n * sxx - sx * sx
    sums = hist.groupBy("client").agg(
        F.sum("hours").alias("sy"), F.sum(F.col("hours") * (F.col("idx") - first_idx)).alias("sxy"))
    slope = ((F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(den)) if den else F.lit(None).cast("double")
    fit = sums.select("client", slope.alias("slope"), (F.col("sy") / n).alias("mean_hours"))
    fit = fit.withColumn("intercept", F.col("mean_hours") - F.col("slope") * F.lit(sx / n))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    idx = F.lit(last_idx) + F.col("h")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * (idx - first_idx), F.col("mean_hours"))
    profile = contract_profile(t.projects, cfg).select("client", "contract_hours")
    return ahead.join(profile, "client", "left").select(
        "client",
        (F.floor((idx) / 12) * 100 + idx % 12 + 1).cast("int").alias("forecast_month"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_hours"),
        F.col("mean_hours").alias("trailing_mean_hours"),
        "contract_hours",
        (F.greatest(trend, F.lit(0.0)) > F.col("contract_hours")).alias("over_contract"),
    )
