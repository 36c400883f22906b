"""Backup catalogs and restore planning.

Backup sets are identified by their medium (path, case ignored) and position on
it; a header read twice appears under two set ids with equal values.  Restore
requests pick a set, and every database file of the set gets a new logical name
and path by relocation rules.  Everything here plans; nothing is restored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.sources.tables import read_table

FULL = 1

# Relocation rules in rule order (the last match wins): folder, suffix, extension.
#   1 data file of group PRIMARY with file id 1      -> data, '', .mdf
#   2 data file of group AUDIT                        -> data, _audit, .ndf
#   3 data file of group INDEXES                      -> data, _indexes, .ndf
#   4 data file of group DATA                         -> data, _data, .ndf
#   5 log file of group id 0                          -> log, _log, .ldf
#   6 full-text file, group containing OtherTables,
#     or logical name starting ftrow_                 -> full-text, _fulltext, .ndf
#   7 data file of a group like %Temp?Storage%        -> data, _temp_storage, .ndf
RELOCATION_RULES = (
    ("data", "", ".mdf"),
    ("data", "_audit", ".ndf"),
    ("data", "_indexes", ".ndf"),
    ("data", "_data", ".ndf"),
    ("log", "_log", ".ldf"),
    ("fulltext", "_fulltext", ".ndf"),
    ("data", "_temp_storage", ".ndf"),
)


def _rule_conditions() -> list[Column]:
    t = F.upper(F.col("file_type"))
    g = F.lower(F.col("file_group_name"))
    return [
        (t == "D") & (g == "primary") & (F.col("file_id") == 1),
        (t == "D") & (g == "audit"),
        (t == "D") & (g == "indexes"),
        (t == "D") & (g == "data"),
        (t == "L") & (F.col("file_group_id") == 0),
        (t == "F") | g.contains("othertables") | F.lower(F.col("logical_name")).startswith("ftrow_"),
        (t == "D") & F.coalesce(g.rlike(r"(?s)temp.storage"), F.lit(False)),
    ]


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(F.trim(c)) > 0, c)


def restore_requests(requests: DataFrame) -> DataFrame:
    """Restore requests with their media list (split on commas, trimmed, blanks dropped, lower case)."""
    media = F.filter(
        F.transform(F.split(F.coalesce(F.col("media_path"), F.lit("")), ","), lambda m: F.lower(F.trim(m))),
        lambda m: m != "",
    )
    return requests.where(F.col("kind") == "restore").withColumn("media", F.array_distinct(media))


def choose_sets(requests: DataFrame, sets: DataFrame) -> DataFrame:
    """The backup set each restore request uses, without pairing requests with every set.

    Sets are first reduced to the best set per (database, medium, position) and the
    highest position per (database, medium) and per database.  A request then looks
    up only its own media, so a database with a huge backup history does not
    multiply the requests made against it.  "Best" is the latest ``backup_finish``,
    then the greatest ``set_id``: the maximum of the struct below.
    """
    req = restore_requests(requests).withColumn("db_k", F.lower("database_name"))
    s = sets.withColumn("db_k", F.lower("database_name")).withColumn("media_k", F.lower("media_path"))
    best = F.max(F.struct("backup_finish", "set_id", "media_path")).alias("best")
    best_media = s.groupBy("db_k", "media_k", F.col("position").alias("target")).agg(best)
    top_media = s.groupBy("db_k", "media_k").agg(F.max("position").alias("top"))
    best_db = s.groupBy("db_k", F.col("position").alias("target")).agg(best)
    top_db = s.groupBy("db_k").agg(F.max("position").alias("top"))
    wanted = F.when(F.col("position") >= 1, F.col("position"))

    by_media = req.where(F.size("media") > 0).select(
        "request_id", "db_k", wanted.alias("wanted"), F.explode("media").alias("media_k")
    )
    target_m = (
        by_media.join(top_media, ["db_k", "media_k"], "left")
        .groupBy("request_id")
        .agg(F.first("wanted").alias("wanted"), F.max("top").alias("top"))
        .select("request_id", F.coalesce("wanted", "top").alias("target"))
    )
    chosen_m = (
        by_media.join(target_m, "request_id")
        .join(best_media, ["db_k", "media_k", "target"])
        .groupBy("request_id", "target")
        .agg(F.max("best").alias("best"))
    )
    by_db = req.where(F.size("media") == 0).select("request_id", "db_k", wanted.alias("wanted"))
    chosen_d = (
        by_db.join(top_db, "db_k", "left")
        .withColumn("target", F.coalesce("wanted", "top"))
        .join(best_db, ["db_k", "target"])
        .select("request_id", "target", "best")
    )
    out = req.join(chosen_m.unionByName(chosen_d), "request_id", "left")
    return out.select(
        "request_id",
        "database_name",
        F.col("position").alias("requested_position"),
        F.col("target").cast("int").alias("position"),
        F.col("best.set_id").alias("set_id"),
        F.col("best.media_path").alias("media_path"),
    )


def latest_backup_set(spark: SparkSession, root: str) -> DataFrame:
    """The backup set each restore request will use."""
    requests, sets = (read_table(spark, root, t) for t in ("db_requests", "backup_sets"))
    return choose_sets(requests, sets)


def relocate(requests: DataFrame, sets: DataFrame, files: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """New logical name and path of every file of each request's chosen set, with errors.

    ``chosen`` is the output of :func:`choose_sets` when the caller has it already.
    """
    chosen = chosen if chosen is not None else choose_sets(requests, sets)
    chosen = chosen.where(F.col("set_id").isNotNull()).select("request_id", "set_id")
    req = requests.select(
        "request_id",
        F.coalesce(_blank_to_null(F.col("new_name")), F.col("database_name")).alias("target"),
        F.coalesce(_blank_to_null(F.col("data_dir")), F.col("default_data_dir")).alias("data"),
        F.coalesce(_blank_to_null(F.col("log_dir")), F.col("default_log_dir")).alias("log"),
        F.coalesce(_blank_to_null(F.col("ft_dir")), F.col("default_log_dir")).alias("fulltext"),
    )
    members = files.dropDuplicates(["set_id", "file_id"])
    rows = chosen.join(req, "request_id").join(members, "set_id")
    folder = suffix = ext = None
    for cond, (fold, suf, ex) in reversed(list(zip(_rule_conditions(), RELOCATION_RULES))):
        cond = F.coalesce(cond, F.lit(False))
        folder = F.when(cond, F.col(fold)) if folder is None else folder.when(cond, F.col(fold))
        suffix = F.when(cond, F.lit(suf)) if suffix is None else suffix.when(cond, F.lit(suf))
        ext = F.when(cond, F.lit(ex)) if ext is None else ext.when(cond, F.lit(ex))
    new_logical = F.concat(F.col("target"), suffix)
    new_path = F.concat(F.rtrim(folder, F.lit("\\/")), F.lit("\\"), new_logical, ext)
    planned = rows.select(
        "request_id", "file_id", "logical_name", new_logical.alias("new_logical_name"), new_path.alias("new_path")
    )
    same_path = Window.partitionBy("request_id", F.lower("new_path"))
    clash = F.col("new_path").isNotNull() & (F.count(F.lit(1)).over(same_path) > 1)
    error = F.when(F.col("new_path").isNull(), F.lit("unmatched")).when(clash, F.lit("collision"))
    return planned.withColumn("error", error)


def restore_file_relocation(spark: SparkSession, root: str) -> DataFrame:
    """New logical name and path of every file of each restore request's chosen set."""
    requests, sets, files = (read_table(spark, root, t) for t in ("db_requests", "backup_sets", "backup_files"))
    return relocate(requests, sets, files)


def restore_plan(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of every restore request: chosen set, target name, file count and validity."""
    requests, sets, files = (read_table(spark, root, t) for t in ("db_requests", "backup_sets", "backup_files"))
    chosen = choose_sets(requests, sets)
    per_request = relocate(requests, sets, files, chosen).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("error") == "unmatched").alias("unmatched"),
        F.count_if(F.col("error") == "collision").alias("collisions"),
    )
    targets = requests.select(
        "request_id", F.coalesce(_blank_to_null(F.col("new_name")), F.col("database_name")).alias("target_name")
    )
    out = chosen.join(targets, "request_id").join(per_request, "request_id", "left").fillna(0, ["files", "unmatched", "collisions"])
    error = (
        F.when(F.col("set_id").isNull(), F.lit("no set"))
        .when(F.col("unmatched") > 0, F.lit("unmatched"))
        .when(F.col("collisions") > 0, F.lit("collision"))
    )
    return out.select(
        "request_id", "database_name", "target_name", "set_id", "position",
        F.col("files").cast("long"), error.alias("error"), error.isNull().alias("valid"),
    )


def restore_path_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Restore targets where two or more database files would land on the same path."""
    requests, sets, files = (read_table(spark, root, t) for t in ("db_requests", "backup_sets", "backup_files"))
    planned = relocate(requests, sets, files).where(F.col("new_path").isNotNull())
    return (
        planned.groupBy("request_id", F.lower("new_path").alias("new_path"))
        .agg(F.count(F.lit(1)).alias("files"), F.array_join(F.array_sort(F.collect_list("logical_name")), ",").alias("logical_names"))
        .where(F.col("files") >= 2)
    )


def backup_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per medium: missing positions, overwritten early sets and repeated header reads."""
    sets = read_table(spark, root, "backup_sets")
    per = sets.groupBy(F.lower("media_path").alias("media")).agg(
        F.count_distinct("position").alias("sets"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.select(
        "media", "sets", "min_position", "max_position",
        (F.col("max_position") - F.col("min_position") + 1 - F.col("sets")).cast("long").alias("missing"),
        (F.col("min_position") > 1).alias("overwritten"),
        (F.col("rows") - F.col("sets")).alias("repeated_headers"),
    )


# Reference time of the freshness report and the age after which a full backup is stale.
FRESHNESS_AS_OF = dt.datetime(2027, 1, 1)
STALE_AFTER = dt.timedelta(days=7)


def backup_freshness(spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Per database: last full and last backup of any kind, and whether the last full is stale."""
    sets = read_table(spark, root, "backup_sets")
    full = F.col("backup_type") == FULL
    per = sets.groupBy("database_name").agg(
        F.max(F.when(full, F.col("backup_finish"))).alias("last_full"),
        F.max("backup_finish").alias("last_any"),
        F.count_distinct(F.when(full, F.struct(F.lower("media_path"), F.col("position")))).alias("full_sets"),
    )
    # A zone-free literal: a Python datetime would pass through the process time zone.
    limit = F.lit((as_of - STALE_AFTER).isoformat(sep=" ")).cast("timestamp_ntz")
    return per.withColumn("stale", F.col("last_full").isNull() | (F.col("last_full") < limit))


def restore_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For each restore request, the newest full backup of its database finished by the request time.

    An as-of join without pairing requests with sets: requests and full sets of a
    database are put on one timeline (a set before a request at the same instant),
    and each request takes the running maximum of ``(backup_finish, set_id)`` of the
    sets before it.  The running maximum is computed in range slices, so a database
    with a huge backup history is spread over many tasks.
    """
    from shipyard.operators.ordering import running_within

    requests, sets = (read_table(spark, root, t) for t in ("db_requests", "backup_sets"))
    no_set = F.lit(None).cast("struct<backup_finish:timestamp_ntz,set_id:bigint>")
    req = requests.where(F.col("kind") == "restore").select(
        "request_id", F.lower("database_name").alias("db_k"), F.col("requested_at").alias("t"),
        F.lit(1).alias("tag"), F.lit(None).cast("long").alias("set_id"), no_set.alias("found"),
    )
    full = sets.where(F.col("backup_type") == FULL).select(
        F.lit(None).cast("long").alias("request_id"), F.lower("database_name").alias("db_k"),
        F.col("backup_finish").alias("t"), F.lit(0).alias("tag"), "set_id",
        F.struct("backup_finish", "set_id").alias("found"),
    )
    timeline = running_within(req.unionByName(full), ["db_k"], ["t", "tag", "set_id"], {"last": ("max", "found")})
    return timeline.where(F.col("tag") == 1).select(
        "request_id",
        F.col("last.set_id").alias("set_id"),
        F.col("last.backup_finish").alias("backup_finish"),
        F.expr("timestampdiff(MICROSECOND, last.backup_finish, t) div 1000000").cast("long").alias("lag_seconds"),
    )


def backup_size_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and size of full backups per database (repeated header reads once)."""
    sets = read_table(spark, root, "backup_sets").where(F.col("backup_type") == FULL)
    once = sets.withColumn("media_k", F.lower("media_path")).dropDuplicates(["database_name", "media_k", "position"])
    return once.groupBy("database_name", F.trunc("backup_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("backups"),
        F.sum("backup_size").cast("decimal(30,0)").alias("total_size"),
        F.max("backup_size").alias("max_size"),
    )


def clean_catalog(sets: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (medium, position): the set with the smallest id, its file count and bytes."""
    keyed = sets.withColumn("media", F.lower("media_path"))
    kept = keyed.groupBy("media", "position").agg(
        F.min_by(F.struct("set_id", "database_name", "backup_type", "backup_finish"), F.col("set_id")).alias("s")
    ).select("media", "position", "s.*")
    members = files.dropDuplicates(["set_id", "file_id"]).groupBy("set_id").agg(
        F.count_distinct("file_id").alias("files"), F.sum("size_bytes").alias("total_file_bytes")
    )
    out = kept.join(members, "set_id", "left")
    return out.select(
        "media", "position", "set_id", "database_name", "backup_type", "backup_finish",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("total_file_bytes", F.lit(0)).cast("decimal(30,0)").alias("total_file_bytes"),
    )


def backup_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean backup catalog: one row per set on each medium with its file count and bytes."""
    sets, files = (read_table(spark, root, t) for t in ("backup_sets", "backup_files"))
    return clean_catalog(sets, files)


def write_backup_catalog(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Ingest headers and file lists with their declared schemas and write the clean catalog."""
    backup_catalog_clean(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def split_delimited(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Each request's list of backup media split into numbered items."""
    from shipyard.operators.lists import split_delimited as split

    requests = read_table(spark, root, "db_requests").select("request_id", "media_path")
    return split(requests, "media_path", delimiter).select("request_id", "item_number", "item")
