"""Read and write WARC archives, and archive web pages with large payloads deduplicated."""

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.corpus import or_empty
from metricwatch.llm.warc_source import BLOCK_SCHEMA, HEADER_SCHEMA, WarcSource
from metricwatch.sources.storage import broadcast_if_small

_registration_lock = threading.Lock()


def _register_data_source(spark: SparkSession) -> None:
    """Register the WARC data source under a lock: re-registering is safe, but concurrent first registrations fail."""
    # Writers look up the data source in the current thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read records from an archive or a directory of archives; see ``WarcReader`` for the options.

    Predicates on header columns in ``where`` are pushed down, so only matching records have their payloads decoded.
    If ``payloads`` is false, none are decoded. Enables filter pushdown for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    schema = f"{HEADER_SCHEMA}, {BLOCK_SCHEMA}" if payloads else HEADER_SCHEMA
    records = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(str(path))
        .filter(where)
    )
    # Spark 4.1 keeps one set of pushed filters per loaded table and applies it to every query of that table. The
    # inline generator prevents later filters from being pushed down, so the DataFrame is safe to reuse.
    return records.select(F.inline(F.array(F.struct("*"))))


def write_warc(records: DataFrame, folder: str, **options) -> None:
    """Append records to a directory as gzipped archives; see ``WarcWriter`` for the options.

    Uses the ``read_warc`` schema. Any column may be missing or null, and extra columns are ignored.
    """
    _register_data_source(records.sparkSession)
    records.write.format(WarcSource.name()).mode("append").options(**options).save(
        str(folder)
    )


def archive_pages(
    pages_df: DataFrame, folder: str, revisit_bytes: int = 1000, **options
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as the payload.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is the response,
    and the others are revisit records that refer to it and have no payload. Duplicate rows produce duplicate records
    of the same type, and a row with a null id is always a response. Null HTML is treated as empty, a null URL stays
    null, and URL control characters are percent-encoded. Other columns are ignored. Empty input gives an empty folder.
    """
    payload = or_empty("html").cast("binary")
    is_large = F.length("payload") >= revisit_bytes
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    pages_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        pages_df.filter(is_large)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .filter("least < original")
    )
    is_revisit = F.col("page_id") < F.col("original")
    http_headers = "map('Content-Type', 'text/html; charset=utf-8', 'Content-Length', string(length(payload)))"
    records = pages_df.join(broadcast_if_small(originals_df), "content", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _format_record_id(F.col("original"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.lit(200).alias("http_status"),
        F.expr(http_headers).alias("http_headers"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, folder, **options)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages written by ``archive_pages``.

    Returns ``page_id``, ``url``, ``record_type``, the page that a revisit ``refers_to``, a response's ``html``, and
    the ``payload_bytes`` and SHA-1 ``payload_digest`` of the full payload. The last two are computed for responses
    and read from the headers for revisits.
    """
    is_response = F.col("record_type") == "response"
    recorded_bytes = F.col("http_headers")["content-length"].cast("long")
    recorded_digest = F.substring_index("payload_digest", ":", -1)
    records = read_warc(
        spark, folder, where=F.col("record_type").isin("response", "revisit")
    )
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(recorded_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(recorded_digest)
        .alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _format_record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
