"""Request, response and session logs: joining them and reading one point
and one set of admin fields per logged row.

`parse_rows` is the single projection that derives everything a row needs
(URL parameters, payload search, point precedence, outcome); the other
functions select from it, so each derived value is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import payload, points, text, urls
from pinloom.functions.cache import per_context


UNION_COLUMNS = ["id", "requestid", "api_type", "api_version", "bunit_id", "tenant_id", "path",
                 "query_string", "created_at", "status", "response_data", "response_created_at",
                 "session_id", "searched_latitude", "searched_longitude", "source"]


def only_requested(responses: DataFrame, requests: DataFrame, max_words: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """The responses that may belong to one of the requests: all that do, and about one in
    a hundred of the others.

    The request ids go into a Bloom filter of 64-bit words, one word for every four ids.
    The words are broadcast, so other responses are dropped where they are read and never
    shuffled. With more than `max_words` words all responses stay; the join sorts them out."""
    words = requests.select("requestid").where(F.col("requestid").isNotNull()).count() // 4 + 1
    if words > max_words:
        return responses
    word = F.pmod(F.xxhash64("requestid"), F.lit(words)).alias("_word")
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(requestid, 1), {6 * i}) & 63 as int))" for i in range(5))
    filled = (requests.where(F.col("requestid").isNotNull()).select(word, F.expr(bits).alias("_bits"))
              .groupBy("_word").agg(F.bit_or("_bits").alias("_filled")))
    return (responses.select("*", word, F.expr(bits).alias("_bits")).join(F.broadcast(filled), "_word")
            .where(F.col("_bits").bitwiseAND(F.col("_filled")) == F.col("_bits")).select(*responses.columns))


def _frequent(rows: DataFrame, name: str, task_rows: int) -> DataFrame:
    """Request ids with more than `task_rows` rows, and into how many parts to split them.
    A sketch of bounded size finds them in one pass without a shuffle: at most 1,000 ids,
    among them every id that makes up a noticeable share of the rows."""
    top = rows.agg(F.expr("approx_top_k(requestid, 1000, 10000)").alias("top")).select(F.inline("top"))
    return top.where(F.col("count") > task_rows).select(
        F.col("item").alias("requestid"), F.ceil(F.col("count") / task_rows).cast("int").alias(name))


def attach_responses(requests: DataFrame, responses: DataFrame, partitions: int | None = None,
                     task_rows: int = config.HOT_KEY_ROWS, few_requests: bool = False) -> DataFrame:
    """Left join of requests to every response of their request id, with no
    time bound; a null request id matches nothing.

    Both sides grow with the logs, so both are hash-partitioned on the
    request id into the session's shuffle partition count (or `partitions`)
    and joined there; the CPU-heavy parsing that follows runs in those
    partitions, which AQE leaves at the requested number. With `few_requests`, as in one
    window or one batch, responses to others are dropped before the shuffle.

    An id with more than `task_rows` requests or responses is split on that side, and the
    rows of the other side are copied to each part. Copies of a request that meet no
    response in their part are dropped again: a split id has responses in another."""
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    resp = responses.select(
        "requestid", F.col("data").alias("response_data"),
        F.col("created_at").alias("response_created_at")).where(F.col("requestid").isNotNull())
    keyed = requests.where(F.col("requestid").isNotNull())
    if few_requests:
        resp = only_requested(resp, keyed)
    # Estimates may differ from run to run, so both sides must split by the same ones.
    hot = _frequent(keyed, "_asked", task_rows).join(_frequent(resp, "_answered", task_rows), "requestid", "full").collect()
    key, both = ["requestid"], [*requests.columns, "response_data", "response_created_at"]
    if hot:
        key = ["requestid", "_a", "_b"]
        hot = F.broadcast(requests.sparkSession.createDataFrame(hot, "requestid string, _asked int, _answered int"))

        def parted(rows, own, other, part, copy, spread):
            return (rows.join(hot, "requestid", "left")
                    .withColumn(part, F.when(F.col(own) > 1, F.pmod(spread, F.col(own))).otherwise(F.lit(0)).cast("int"))
                    .withColumn(copy, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1))))

        keyed = parted(keyed, "_asked", "_answered", "_a", "_b", F.xxhash64("id")).drop("_asked")
        resp = (parted(resp, "_answered", "_asked", "_b", "_a", F.xxhash64("response_created_at", "response_data"))
                .drop("_asked", "_answered").withColumn("_met", F.lit(True)))
    joined = keyed.repartition(n, *key).join(resp.repartition(n, *key), key, "left")
    if hot:
        joined = joined.where(F.col("_met") | F.col("_answered").isNull())
    joined = joined.select(*both)
    # Rows without a request id match nothing; they skip the shuffle so that
    # many of them cannot pile up in the partition of the null key.
    unkeyed = (requests.where(F.col("requestid").isNull())
               .withColumn("response_data", F.lit(None).cast("string"))
               .withColumn("response_created_at", F.lit(None).cast("timestamp")))
    return joined.unionByName(unkeyed)


def union_sources(joined: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bag union of joined request rows and scanned session rows."""
    extra = [c for c in joined.columns if c not in UNION_COLUMNS]
    req = joined.withColumn("source", F.lit("request"))
    ses = sessions.withColumn("source", F.lit("session"))
    out = req.unionByName(ses, allowMissingColumns=True)
    return out.select(*UNION_COLUMNS, *[c for c in extra if c in out.columns])


def parse_rows(rows: DataFrame) -> DataFrame:
    """Adds the derived columns of each logged row.

    - `is_error`: the payload's top-level status is a failure spelling.
    - `point`, `point_from`: the first candidate by precedence, validated. Most rows have
      one in their response, so those of the URL are only looked for where they decide.
    - `outcome`: kept, dropped_error or dropped_no_latlong.
    - `src_pincode` ... `src_address`: response fields unless the call
      failed, else the URL's, per field.
    """
    c = _parse_columns()
    df = rows.select("*", c["url"])
    df = df.select("*", c["params"])
    df = df.select("*", c["firsts"])
    df = df.withColumn("_pay", c["pay"])
    df = df.withColumn("is_error", F.coalesce(F.col("_pay.is_error"), F.lit(False)))
    df = df.select("*", c["point"])
    df = df.select("*", *c["final"])
    return (df.drop("_url", "_firsts", "_pay", "_uf", "_from")
            .withColumnRenamed("_params", "url_params"))


@per_context
def _parse_columns() -> dict:
    """The expressions of `parse_rows`, built once per Spark context."""
    def found(p: F.Column, name: str) -> F.Column:
        return points.let(p, lambda q: F.when(q.isNotNull(), F.struct(q.alias("point"), F.lit(name).alias("source"))))

    err, firsts = F.col("is_error"), F.col("_firsts")
    session = F.when(F.col("searched_latitude").isNotNull() & F.col("searched_longitude").isNotNull(),
                     points.point(F.col("searched_latitude"), F.col("searched_longitude")))
    response = found(F.when(~err & F.col("_pay.lat").isNotNull(),
                            points.point(F.col("_pay.lat"), F.col("_pay.lng"))), "response")
    directions = F.coalesce(F.lower(F.col("api_type")).endswith("/directions.json"), F.lit(False))
    origin = urls.directions_origin(F.col("_url"), F.col("_params"))
    # The URL's own point comes before the response's for directions, else after it.
    chosen = F.coalesce(found(session, "session"),
                        F.when(directions, found(origin, "directions")).otherwise(response),
                        found(urls.url_point(firsts), "request"), response)
    final = F.col("point")
    out = [F.when(final.isNotNull(), F.col("_from")).alias("point_from"),
           F.when(final.isNotNull(), "kept").when(err, "dropped_error")
           .otherwise("dropped_no_latlong").alias("outcome")]
    for field in ("pincode", "district", "state", "address"):
        out.append(F.coalesce(F.when(~err, F.col(f"_pay.{field}")), F.col(f"_uf.{field}")).alias(f"src_{field}"))
    return {
        "url": _lateral_column(_url=urls.url_text(F.col("path"), F.col("query_string"))),
        "params": _lateral_column(_params=urls.params(F.col("_url"))),
        "firsts": _lateral_column(_firsts=urls.first_values(F.col("_params"))),
        "pay": payload.scan(F.col("response_data")),
        "point": F.inline(F.transform(F.array(chosen), lambda c: F.struct(
            points.valid_or_null(c["point"]).alias("point"), c["source"].alias("_from"),
            urls.url_fields(firsts).alias("_uf")))),
        "final": out,
    }


def _lateral_column(**cols) -> F.Column:
    return F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))


def lateral(df: DataFrame, **cols) -> DataFrame:
    """Adds columns through a one-row lateral view, so each is computed once
    per row even where later expressions refer to it many times (the
    optimizer does not copy a generator's expressions into its consumers)."""
    return df.select("*", _lateral_column(**cols))


def brand_and_version(df: DataFrame) -> DataFrame:
    """Business unit from a brand-scoped path and API version from the endpoint."""
    return (df.withColumn("bunit_from_path", urls.brand_from_path(F.col("path")))
            .withColumn("version_from_api", urls.version_from_api(F.col("api_type"))))


def clean_source_fields(df: DataFrame) -> DataFrame:
    """Strict pincode, trimmed district and state without placeholders."""
    return (df.withColumn("src_pincode", text.clean_pincode(F.col("src_pincode")))
            .withColumn("src_district", text.clean_name_field(F.col("src_district")))
            .withColumn("src_state", text.clean_name_field(F.col("src_state"))))
