"""Web archives (WARC files) written and read in parallel, whatever their size.

A record begins with the magic line WARC/1.1, but payloads may hold that line
too, even whole records. So a reader that starts in the middle of a file, as
Spark's tasks do, cannot tell which magic lines are real. Every task therefore
gives out candidates: where a magic line stands, and where the record that it
might begin would end. Following these pointers from the start of each file
reaches exactly the real records.

Most candidates point to the next one in their part of the file. Such a stretch
counts as one step, and the steps are followed by pointer jumping, which
doubles their length each time. So the number of joins grows with the logarithm
of the parts and false magic lines in a file, not with its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.stage import staged
from pricelake.session import scratch_path

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Parts that the copies of one payload are dealt into while their first is looked for.
SALTS = 64


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32; each 5 bytes give 8 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _payload(html_col: str) -> Column:
    return F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))


def earlier_copies(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page has too, with the largest id of those, but for that page itself.

    Returns distinct (id, digest, refers_to), with the payload's SHA-1 in
    hexadecimal, as rows with null or repeated ids may differ. Payloads below `least_bytes` are not
    compared. The copies of a payload are dealt by a hash of their id, so
    that no task gets all of them.
    """
    payload = _payload(html_col)
    rows = pages.select(F.col(id_col).alias("id"), F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("digest"))
    rows = staged(rows.filter("digest is not null").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))), "payload-digests")
    parts = rows.groupBy("digest", "salt").agg(F.max("id").alias("top"), F.count("*").alias("n"))
    same = Window.partitionBy("digest")
    parts = parts.select("digest", "salt", F.max("top").over(same).alias("refers_to"), F.sum("n").over(same).alias("n")).filter("n > 1")
    return rows.join(parts, ["digest", "salt"]).filter("not id <=> refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0, file_records: int = 100_000) -> None:
    """Write one record per page into new WARC files below `path`.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    largest id is a response, and the others are revisits of it without a
    payload; smaller payloads are all responses. Records carry the HTTP
    header with the full payload's length and its digest in both cases.

    A null or empty page has an empty payload. A null URL leaves out its
    header line; line ends in a URL are escaped. Rows that repeat the largest
    id are responses too; a row with a null id is a revisit where another page
    has its payload. Other columns are not read.
    """
    copies = staged(earlier_copies(pages, id_col, html_col, least_bytes), "revisits")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), _payload(html_col).alias("payload"), F.octet_length(_payload(html_col)).alias("n"))
    same = F.col("id").eqNullSafe(F.col("copy")) & (F.sha1("payload") == F.col("digest"))
    rows = rows.join(copies.withColumnRenamed("id", "copy"), same, "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit(END))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {UNCHANGED}\r\nWARC-Refers-To: "), name("refers_to"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(again, 0).otherwise(F.col("n"))).cast("string")),
    ]
    head = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(END), http).cast("binary")
    record = F.concat(head, F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    # The text writer adds the two line ends that close a record, and commits each task's files once.
    rows.select(record.cast("string")).write.option("lineSep", END).option("maxRecordsPerFile", file_records).text(path)


def _header(head: Column, name: str) -> Column:
    """A header field's value within a block of header lines; null where it is missing."""
    found = F.regexp_extract(head, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every magic line: file, part, at (of the magic line), next (of the record it might begin), stop (of the text) and the text itself."""
    length = len(MAGIC)
    cut = spark.read.option("lineSep", MAGIC).option("recursiveFileLookup", "true").text(path)
    cut = cut.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), "value")
    head = F.substring_index("value", END, 1)
    block = F.when(F.contains("value", F.lit(END)), _header(head, "Content-Length").try_cast("long"))
    cut = cut.withColumn("size", F.octet_length("value").cast("long") + length).withColumn("span", length + F.octet_length(head) + len(END) + block + len(END))
    path = scratch_path(spark, "archive-candidates")
    cut.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(cut.schema).parquet(path)


def _chains(cut: DataFrame) -> DataFrame:
    """Every piece of `cut` with its position, and `real` where a chain from the file's start reaches it."""
    narrow = cut.drop("value")
    parts = narrow.groupBy("file", "part").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(MAGIC)
    parts = parts.select("file", "part", before.alias("before"))
    order = Window.partitionBy("file", "part").orderBy("place")
    inside = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = narrow.withColumn("inside", inside).join(parts, ["file", "part"]).withColumn("at", F.col("before") + F.col("inside")).withColumn("next", F.col("at") + F.col("span"))
    # A stretch goes on for as long as each candidate's record ends where the next one stands.
    new = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True)).cast("long")
    rows = rows.withColumn("stretch", F.sum(new).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = staged(rows.drop("before", "inside", "span"), "archive-chains")

    key = ["file", "part", "stretch"]
    steps = rows.groupBy(*key).agg(F.max_by("next", "at").alias("to"))
    entered = steps.select("file", F.col("to").alias("at")).filter("at is not null").unionAll(rows.select("file", F.lit(0).cast("long").alias("at"))).distinct()
    entries = staged(rows.select(*key, "at").join(entered, ["file", "at"]).join(steps, key), "archive-entries")
    reached, jumps, many = entries.filter("at = 0").select("file", "at"), entries.select("file", "at", "to"), -1
    while True:
        reached = staged(reached.unionAll(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at")).filter("at is not null")).distinct(), "archive-reached")
        found = reached.count()
        if found == many:
            break
        many = found
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = staged(jumps.join(further, ["file", "to"]).select("file", "at", F.col("further").alias("to")).filter("to is not null"), "archive-jumps")
    real = entries.join(reached, ["file", "at"]).select(*key, F.col("at").alias("entry"))
    return rows.join(real, key, "left").withColumn("real", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))).drop("entry", "stretch")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files below `path`.

    Columns: file, record_type, record_id,
    target_uri, refers_to, payload_digest (without its algorithm), http_bytes
    (the length that the HTTP header names) and payload (binary; empty in
    revisits). Header fields that are missing are null. A magic line within a
    payload begins no record. Where a record's length does not lead to
    another record, the rest of its file is left out. Files without records
    give no rows.
    """
    cut = _candidates(spark, path)
    chains = _chains(cut)
    # Few pieces are not a whole record by themselves: those around false magic lines, and what stands before a file's first record.
    whole = F.col("real") & (F.col("at") + F.col("size") == F.col("next"))
    odd = chains.withColumn("whole", whole).filter("not whole")
    last = F.last(F.when(F.col("real"), F.struct("at", "next")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    odd = odd.withColumn("record", last).select("place", F.when((F.col("at") == F.col("record.at")) | (F.col("at") < F.col("record.next")), F.col("record.at")).alias("record"), F.col("at").alias("order"))
    odd = staged(odd, "archive-odd")
    plain = cut.join(odd, "place", "left_anti").select("file", "place", "value")
    pieces = cut.join(odd.filter("record is not null"), "place").groupBy("file", "record")
    joined = pieces.agg(F.min_by("place", "order").alias("place"), F.array_sort(F.collect_list(F.struct("order", "value"))).alias("all"))
    joined = joined.select("file", "place", F.array_join(F.col("all.value"), MAGIC).alias("value"))

    head = F.substring_index("value", END, 1)
    block = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(END) + 1, _header(head, "Content-Length").cast("int"))
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    rows = plain.unionAll(joined).select("file", "place", head.alias("head"), block.alias("block"))
    payload = F.substring(F.col("block"), F.octet_length(http) + len(END) + 1, F.octet_length("block"))
    fields = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
    return rows.select(
        "file",
        *[_header(F.col("head"), name).alias(c) for c, name in fields.items()],
        F.substring_index(_header(F.col("head"), "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        _header(http, "Content-Length").try_cast("long").alias("http_bytes"),
        payload.alias("payload"),
    )


def archived_pages(spark: SparkSession, path: str, id_col: str = "page_id") -> DataFrame:
    """What `write_archives` has stored of each page: id, payload_bytes, payload_digest, record_type and refers_to.

    Length and digest of a response are taken from the payload that was read;
    a revisit names those of the page it refers to.
    """
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        number("record_id").alias(id_col),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("http_bytes")).alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
