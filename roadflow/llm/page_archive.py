"""Convert web pages to WARC records, deduplicating large payloads with revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.corpus import deduplicate_by_key
from roadflow.llm.id_filter import filter_ids
from roadflow.llm.warc import CHUNK_BYTES
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

_RECORD_ID_PREFIX = "urn:roadflow:page:"
# The WARC 1.1 profile URI for a revisit record with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a column of record ids produced by `build_page_chunks`."""
    return F.substring_index(record_id_col, ":", -1).try_cast("long")


def _build_record_id(page_id_col: str) -> Column:
    return F.concat(F.lit(_RECORD_ID_PREFIX), F.col(page_id_col).cast("string"))


def _split_into_chunks(
    records: DataFrame, headers: dict[str, Column], chunk_bytes: int
) -> DataFrame:
    """Split each record's `payload` into chunk rows, adding `headers` to the common WARC headers."""
    headers = {
        **headers,
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    first_chunk_cols = {
        "headers": F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())),
        "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary"),
        "payload_bytes": F.octet_length("payload").cast("long"),
    }
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.octet_length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    return records.select(
        "*", F.posexplode(chunk_starts).alias("chunk_no", "start")
    ).select(
        _build_record_id("page_id").alias("record_id"),
        F.col("chunk_no").cast("long"),
        *[
            F.when(F.col("chunk_no") == 0, value).alias(name)
            for name, value in first_chunk_cols.items()
        ],
        F.substring("payload", F.col("start"), chunk_bytes).alias("data"),
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one WARC record per page, split into chunks for `warc.write_archives`.

    The payload is the UTF-8 encoded `html`. Among identical payloads of at least
    `min_revisit_bytes`, the largest `page_id` becomes the response record and the rest become
    revisit records that refer to it. Smaller payloads are always responses. Records are timestamped
    with `captured_at`, which defaults to the current time.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Rows with a null
    `page_id` are dropped, duplicate ids keep the greatest `html`, and other columns are ignored.
    """
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = F.lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn(
        "payload", payload
    )
    pages = pages.withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha1("payload")}
    )

    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    digests_df = pages.withColumn("check", F.xxhash64("payload")).drop(
        "html", "payload"
    )
    digests_df = materialize(
        digests_df.filter(F.col("size") >= min_revisit_bytes), "page-digests"
    )
    digest_counts_df = digests_df.groupBy("digest", "check").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    revisits_df = join_skewed_lookup(
        digests_df, digest_counts_df.filter("copies > 1"), "digest", "check"
    )
    revisits_df = materialize(revisits_df.filter("page_id != original"), "revisits")

    responses_df = filter_ids(pages, revisits_df.select("page_id"), keep=False)
    response_headers = {"WARC-Type": F.lit("response"), "WARC-Date": warc_date}
    revisit_headers = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Date": warc_date,
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(
            F.lit("<"), _build_record_id("original"), F.lit(">")
        ),
    }
    return _split_into_chunks(responses_df, response_headers, chunk_bytes).unionByName(
        _split_into_chunks(
            revisits_df.withColumn("payload", F.lit(b"")), revisit_headers, chunk_bytes
        )
    )
