"""Key/value database settings: versions, conflicts, drift across environments, backup labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.operators.ordering import previous_within
from shipyard.sources.tables import read_table

APP_LABEL = "applicationversion"
DB_LABEL = "databaseversion"
# Environments a project's databases are named after: <project>_<env>.
ENVIRONMENTS = ("dev", "qa", "uat", "prod")


def label_key(label: Column) -> Column:
    """Labels match ignoring case and trailing spaces; a leading space makes another label."""
    return F.lower(F.rtrim(label))


def versions(settings: DataFrame) -> DataFrame:
    """Per database: greatest trimmed application and database version (NULL values ignored)."""
    key = label_key(F.col("label"))
    value = F.trim(F.col("value"))
    return settings.groupBy("database_name").agg(
        F.max(F.when(key == APP_LABEL, value)).alias("app_version"),
        F.max(F.when(key == DB_LABEL, value)).alias("db_version"),
    )


def settings_versions(spark: SparkSession, root: str) -> DataFrame:
    """Application and database version of each database from its settings."""
    return versions(read_table(spark, root, "db_settings"))


def settings_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Settings holding more than one distinct value for a database and label."""
    settings = read_table(spark, root, "db_settings")
    value = F.trim(F.col("value"))
    return (
        settings.groupBy("database_name", label_key(F.col("label")).alias("label"))
        .agg(
            F.count_distinct(value).alias("values"),
            F.max(value).alias("chosen"),
            F.max("updated_at").alias("last_updated"),
        )
        .where(F.col("values") >= 2)
    )


def history(settings: DataFrame) -> DataFrame:
    """Each change of a setting's trimmed value per database and label, in ``updated_at`` order.

    Exact repeats (after trimming and folding the label) count once; a row is a change
    when it is the first of its database and label or its value differs from the one
    before it (NULL counts as a value).  Two values stamped at the same time are taken
    in value order.
    """
    rows = settings.select(
        "database_name",
        label_key(F.col("label")).alias("label"),
        "updated_at",
        F.trim(F.col("value")).alias("value"),
    ).distinct()
    ordered = previous_within(rows, ["database_name", "label"], ["updated_at", "value"], ["value"])
    changed = F.col("is_first") | ~F.col("value").eqNullSafe(F.col("previous_value"))
    return ordered.where(changed).select(
        "database_name", "label", "updated_at", "value", "previous_value", "is_first"
    )


def settings_history(spark: SparkSession, root: str) -> DataFrame:
    """Value changes of every database setting over time, with the value each replaced."""
    return history(read_table(spark, root, "db_settings"))


def environment_databases(df: DataFrame, col: str = "database_name") -> DataFrame:
    """Rows whose database is named ``<project>_<env>``, with ``project`` and ``env`` added."""
    env = F.regexp_extract(F.col(col), r"_([^_]*)$", 1)
    project = F.regexp_extract(F.col(col), r"^(.*)_[^_]*$", 1)
    return df.withColumn("env", env).withColumn("project", project).where(
        F.col("env").isin(*ENVIRONMENTS) & (F.col("project") != "")
    )


def drift(settings: DataFrame) -> DataFrame:
    """Projects whose environments run different application or database versions."""
    per_db = environment_databases(versions(settings))
    return (
        per_db.groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("databases"),
            F.count_distinct("app_version").alias("app_versions"),
            F.count_distinct("db_version").alias("db_versions"),
        )
        .where(F.col("databases") >= 2)
        .withColumn("drift", (F.col("app_versions") > 1) | (F.col("db_versions") > 1))
    )


def version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Projects whose dev, qa, uat and prod databases disagree on versions."""
    return drift(read_table(spark, root, "db_settings"))


def _prefixed(prefix: Column, body: Column) -> Column:
    """``prefix - body``, the prefix and its separator left out when NULL or only spaces."""
    present = prefix.isNotNull() & (F.length(F.rtrim(prefix)) > 0)
    return F.when(present, F.concat(prefix, F.lit(" - "), body)).otherwise(body)


def labels(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Name and description labels of each backup request from its database's versions."""
    v = versions(settings)
    backups = requests.where(F.col("kind") == "backup").join(v, "database_name", "left")
    app = F.coalesce(F.col("app_version"), F.lit("unknown"))
    db = F.coalesce(F.col("db_version"), F.lit("unknown"))
    name = _prefixed(F.col("backup_name"), F.concat(F.lit("App ("), app, F.lit("); DB ("), db, F.lit(")")))
    # A zone-free time is cut from its text: formatting it would pass through the session's time zone.
    written = F.col("requested_at").cast("string")
    stamp = F.concat(F.substring(written, 1, 19), F.lit("."), F.rpad(F.substring(written, 21, 3), 3, "0"))
    desc_body = F.concat(F.lit("Date ("), stamp, F.lit("); Server ("), F.col("server_name"), F.lit(")"))
    return backups.select(
        "request_id",
        "database_name",
        app.alias("app_version"),
        db.alias("db_version"),
        name.alias("name"),
        _prefixed(F.col("backup_description"), desc_body).alias("description"),
    )


def backup_labels(spark: SparkSession, root: str) -> DataFrame:
    """Name and description label of each requested backup."""
    requests, settings = (read_table(spark, root, t) for t in ("db_requests", "db_settings"))
    return labels(requests, settings)
