"""Jobs over logged scoring requests: routing, basin lookups and request analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinflow.functions.requests import in_bank, parse_requests, runoff_depth
from basinflow.functions.time import utc_date
from basinflow.session import small_side
from basinflow.sources.tables import read_table
from basinflow.sources.tiles import current_tiles


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_requests(read_table(spark, root, "requests"))


def route_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Model of the bank for each request's runoff: half-to-even rounding, out-of-bank flagged."""
    reqs = parsed_requests(spark, root).where(F.col("runoff").isNotNull())
    depth = runoff_depth("runoff")
    return reqs.select(
        "request_id",
        "runoff",
        depth.alias("runoff_depth"),
        F.when(in_bank(depth), F.lit("ok")).otherwise(F.lit("out_of_bank")).alias("status"),
    )


def _named_basins(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose body parses and whose huc is a non-empty JSON string (trimmed)."""
    return parsed_requests(spark, root).where(F.col("huc").isNotNull() & (F.col("huc") != ""))


def top_requested_basins(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested basins with their share of all well-formed basin requests.

    Counting is a partial aggregate; the top ``k`` come from an ordered
    limit (per-partition top-k, then a merge), never a global sort.
    """
    counts = _named_basins(spark, root).groupBy("huc").agg(F.count("*").cast("bigint").alias("n_requests"))
    total = counts.agg(F.sum("n_requests")).first()[0] or 0
    top = counts.orderBy(F.col("n_requests").desc(), F.col("huc").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("huc").asc())).cast("int")
    )
    return ranked.select(
        "rank", "huc", "n_requests", F.try_divide(F.col("n_requests").cast("double"), F.lit(float(total))).alias("share")
    )


def distinct_clients_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct clients per basin and UTC day of sending."""
    reqs = _named_basins(spark, root).where(F.col("client").isNotNull())
    return reqs.groupBy("huc", utc_date("sent_at").alias("day")).agg(
        F.count("*").cast("bigint").alias("n_requests"),
        F.approx_count_distinct("client", rsd).cast("bigint").alias("n_clients"),
    )


def basin_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Boundary of every basin code named in requests; invalid and unknown codes reported."""
    codes = _named_basins(spark, root).select("huc").distinct()
    bounds = read_table(spark, root, "boundaries").select("huc", "epsg", "rings")
    joined = codes.join(bounds, "huc", "left")
    valid = F.col("huc").rlike(r"^[0-9]{12}\z")
    status = (
        F.when(~valid, F.lit("invalid")).when(F.col("rings").isNull(), F.lit("unknown")).otherwise(F.lit("found"))
    )
    found = status == "found"
    return joined.select(
        "huc", status.alias("status"), F.when(found, F.col("epsg")).alias("epsg"), F.when(found, F.col("rings")).alias("rings")
    )


def tile_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (huc, idx_0, idx_1) named by well-formed tile requests."""
    reqs = parsed_requests(spark, root).where((F.col("kind") == "tile") & F.col("reason").isNull())
    return reqs.select("huc", F.col("row").alias("idx_0"), F.col("column").alias("idx_1")).distinct()


def select_tile(spark: SparkSession, root: str) -> DataFrame:
    """Point lookup of the current tiles named by tile requests, comparing codes as strings."""
    keys = small_side(tile_request_keys(spark, root))
    tiles = current_tiles(spark, root).select("huc", "idx_0", "idx_1", "version", "dims")
    return tiles.join(keys, ["huc", "idx_0", "idx_1"], "left_semi")


# DuckDB reference SQL over the input tables (registered as views by name).

TOP_REQUESTED_BASINS_SQL = """
WITH named AS (
    SELECT trim(json_extract_string(body, '$.huc')) AS huc
    FROM requests
    WHERE try(json_valid(body)) AND json_type(body) = 'OBJECT' AND json_type(body, '$.huc') = 'VARCHAR'
),
counts AS (SELECT huc, count(*) AS n FROM named WHERE huc <> '' GROUP BY huc)
SELECT CAST(row_number() OVER (ORDER BY n DESC, huc) AS INTEGER) AS rank, huc, CAST(n AS BIGINT) AS n_requests,
       n / sum(n) OVER () AS share
FROM counts
QUALIFY rank <= 10
"""

ROUTED_RUNOFF_SQL = """
WITH parsed AS (
    SELECT request_id, body, json_type(body, '$.runoff') AS t
    FROM requests WHERE try(json_valid(body)) AND json_type(body) = 'OBJECT'
),
numbers AS (
    SELECT request_id,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.runoff') AS DOUBLE)
                WHEN t = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(body, '$.runoff')) AS DOUBLE) END AS runoff
    FROM parsed
)
SELECT request_id, runoff, TRY_CAST(round_even(runoff, 0) AS INTEGER) AS runoff_depth,
       CASE WHEN round_even(runoff, 0) BETWEEN 1 AND 10 THEN 'ok' ELSE 'out_of_bank' END AS status
FROM numbers WHERE runoff IS NOT NULL
"""

REQUESTED_BOUNDARIES_SQL = """
WITH codes AS (
    SELECT DISTINCT trim(json_extract_string(body, '$.huc')) AS huc
    FROM requests
    WHERE try(json_valid(body)) AND json_type(body) = 'OBJECT' AND json_type(body, '$.huc') = 'VARCHAR'
)
SELECT c.huc,
       CASE WHEN NOT regexp_full_match(c.huc, '[0-9]{12}') THEN 'invalid'
            WHEN b.huc IS NULL THEN 'unknown' ELSE 'found' END AS status,
       CASE WHEN regexp_full_match(c.huc, '[0-9]{12}') THEN b.epsg END AS epsg
FROM codes c LEFT JOIN boundaries b USING (huc)
WHERE c.huc <> ''
"""
