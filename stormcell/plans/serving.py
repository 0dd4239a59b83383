"""Job: score scans with the production model (or a named one), adapted to its input contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.scoring import sigmoid
from stormcell.operators import registry as rg
from stormcell.operators import scans as sc
from stormcell.operators import serving as sv
from stormcell.operators import tensors as tn
from stormcell.plans.stored_models import channel_features, usable_models
from stormcell.plans.training import stored_model
from stormcell.sources.tables import read_table


def resolve_request(versions: DataFrame, request: str | None) -> dict:
    """The version to score with: ``request`` by name or ``production``; by default the
    production alias, else the newest registered version.  Fails clearly when nothing matches."""
    if request is None:
        prod = rg.resolve_model(versions, "production").limit(1).collect()
        if prod:
            return prod[0].asDict()
        newest = versions.agg(F.max(F.struct("created_at", "version_id", "name"))["name"]).collect()[0][0]
        if newest is None:
            raise LookupError("the registry is empty; refusing to score")
        request = newest
    return rg.require_model(rg.resolve_model(versions, request), request)


def _usable_version(versions: DataFrame, models: DataFrame, request: str | None) -> tuple[dict, dict]:
    """The version to score with and its stored model; only the default choice passes over versions without one."""
    with_model = versions.join(models.select("version_id"), "version_id", "left_semi")
    in_production = request is None and not rg.resolve_model(versions, "production").isEmpty()
    version = resolve_request(versions if request or in_production else with_model, request)
    model = models.filter(F.col("version_id") == version["version_id"]).first()
    if model is None:
        raise LookupError(f"version {version['version_id']} has no usable stored model; refusing to score")
    return version, model.asDict()


def score_with_production(spark: SparkSession, tables_dir: str, runs_dir: str | None = None, request: str | None = None) -> DataFrame:
    """Every usable scan scored by the resolved version, stamped with its name and version.

    The weights are those stored with the version's training run: in the table
    ``run_models``, linear in a scan's channel features, or under ``runs_dir``
    for runs trained there, whose models take scan tensors adapted to the
    family's input contract.
    """
    versions, raw = read_table(spark, tables_dir, "model_versions"), read_table(spark, tables_dir, "radar_scans")
    if runs_dir is None:
        version, model = _usable_version(versions, usable_models(spark, tables_dir), request)
        scored = channel_features(raw).withColumns({"bias": F.lit(model["bias"]), "weights": F.array(*map(F.lit, model["weights"]))}) \
            .withColumn("logit", sv.linear_logit()).withColumn("probability", sigmoid("logit"))
    else:
        version = resolve_request(versions, request)
        contract = sv.FAMILY_CONTRACTS[sv.family_of_model(version["name"])]
        model = stored_model(spark, runs_dir, version["run_id"])
        scored = sv.score_tensors(sv.adapt(tn.scan_tensors(sc.preprocess_scans(raw)), contract), sv.channel_summary_model, model.to_json())
    return scored.select("filename", "logit", "probability",
                         F.lit(version["name"]).alias("model_name"),
                         F.lit(int(version["version"])).cast("long").alias("model_version"))
