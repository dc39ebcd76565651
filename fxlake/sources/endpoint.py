"""The quote endpoint: fetching pair histories and repairing the answers.

``fetch_responses`` calls the endpoint from the executors: the request list is
a DataFrame, each task fetches its share of the pairs through a transport
function, and the answers come back as rows (pair, days, requested_at, status,
body). The transport is a parameter, so tests and replays can answer from a
table of recorded responses instead of the network.

An answer is usable when its status is 200 and its body is one JSON value
whose top level is an array or an object. Records of a usable answer get
their ``code`` and ``codein`` filled from the requested pair when absent or
falsy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.keys import split_pair
from fxlake.functions.records import fill_codes, top_level_records

RESPONSE_SCHEMA = "pair STRING, days INT, requested_at TIMESTAMP_NTZ, status INT, body STRING"

Transport = Callable[[str, int], tuple[int, str]]


def http_transport(url: str, timeout: float = 30.0) -> Transport:
    """Transport that GETs ``url`` with a timeout.

    ``url`` is a template with ``{pair}`` (BASE-QUOTE) and ``{days}`` (history
    length) placeholders.
    """
    def fetch(pair: str, days: int) -> tuple[int, str]:
        import urllib.request
        import urllib.error
        try:
            with urllib.request.urlopen(url.format(pair=pair, days=days), timeout=timeout) as r:
                return int(r.status), r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", errors="replace")
    return fetch


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """Fetch every (pair, days) request on the executors; one row per request.

    Requests without a pair or a positive number of days are not sent. Each
    answer gets a unique ``response_id``, so it can be landed as it is. An endpoint
    that cannot be reached (refused, timed out) gives a row without status and body.

    ``partitions`` bounds how many requests run at once. Task retries repeat
    requests, so persist the result before using it twice.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for pair, days in zip(batch["pair"], batch["days"]):
                try:
                    status, body = transport(pair, int(days))
                except OSError:  # what urllib and sockets raise
                    status, body = None, None
                out.append((pair, int(days), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body))
            yield pd.DataFrame(out, columns=["pair", "days", "requested_at", "status", "body"]) \
                .astype({"status": "Int32"})

    return (requests.select("pair", F.col("days").cast("int"))
                    .where(F.col("pair").isNotNull() & (F.col("days") > 0))
                    .repartition(partitions)
                    .mapInPandas(run, RESPONSE_SCHEMA)
                    .select(F.monotonically_increasing_id().alias("response_id"), "*"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request line with its pair judged and split (text kept exactly)."""
    return (requests.select("request_id", "pair", split_pair(F.col("pair")).alias("_p"))
                    .select("request_id", "pair", "_p.valid", "_p.base", "_p.quote"))


def with_records(responses: DataFrame) -> DataFrame:
    """Responses with the body's ``elements`` (NULL unless an array or object) and pair parts."""
    return responses.select("*", top_level_records(F.col("body")).alias("elements"),
                            split_pair(F.col("pair")).alias("_p"))


def repaired_records(responses: DataFrame) -> DataFrame:
    """Records of usable 200 responses with codes filled from the pair, in body order."""
    rows = with_records(responses).where((F.col("status") == 200) & F.col("_p.valid")
                                          & F.col("elements").isNotNull())
    exploded = rows.select("response_id", "pair", F.col("_p.base").alias("_b"),
                           F.col("_p.quote").alias("_q"),
                           F.posexplode("elements").alias("pos", "_e"))
    fixed = fill_codes(F.col("_e"), F.col("_b"), F.col("_q"))
    return exploded.select("response_id", F.col("pos").cast("bigint"), "pair",
                           fixed["record"].alias("record"),
                           fixed["filled_code"].alias("filled_code"),
                           fixed["filled_codein"].alias("filled_codein"))


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Responses that cannot be landed, with the reason and whether each is its pair's latest."""
    w = Window.partitionBy("pair").orderBy(F.col("requested_at").desc(),
                                           F.col("response_id").desc())
    rows = with_records(responses).withColumn("latest", F.row_number().over(w) == 1)
    reason = (F.when(F.col("status").isNull(), F.lit("no_answer"))
               .when(F.col("status") != 200, F.lit("status"))
               .when(F.col("elements").isNull(), F.lit("bad_body")))
    return (rows.select("response_id", "pair", "requested_at", "status", reason.alias("reason"),
                        "latest")
                .where(F.col("reason").isNotNull()))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct valid pairs of active request lines, with base and quote."""
    return (requests.where(F.col("active"))
                    .select("pair", split_pair(F.col("pair")).alias("_p"))
                    .where(F.col("_p.valid"))
                    .select("pair", F.col("_p.base").alias("base"),
                            F.col("_p.quote").alias("quote"))
                    .distinct())


def latest_answers(responses: DataFrame) -> DataFrame:
    """Each pair's latest response (requested_at, then response_id)."""
    order = F.struct("requested_at", "response_id")
    return (responses.groupBy("pair")
                     .agg(F.max_by(F.struct("response_id", "status", "body"), order).alias("_a"))
                     .select("pair", "_a.response_id", "_a.status", "_a.body"))


Answers = Callable[[DataFrame, int], DataFrame]


def live_answers(requests: DataFrame, transport: Transport, partitions: int = 8) -> Answers:
    """Answers to attempts at the endpoint itself; a pair on several lines gets its longest history."""
    wanted = requests.where(F.col("active")).groupBy("pair").agg(F.max("days").alias("days"))
    return lambda pairs, attempt: fetch_responses(wanted.join(pairs, "pair", "left_semi"), transport, partitions)


def recorded_answers(responses: DataFrame) -> Answers:
    """Answers from a table: a pair's first attempt gets its latest row, each further one the next older."""
    newest = Window.partitionBy("pair").orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    numbered = responses.withColumn("attempt", F.row_number().over(newest))
    return lambda pairs, attempt: (numbered.where(F.col("attempt") == attempt).drop("attempt")
                                   .join(pairs, "pair", "left_semi"))


def landing_plan(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """For each pair of ``requested_pairs``: its answer, the skip reason if any, and the repaired file.

    Columns: pair, path, response_id, status, reason (NULL when the pair lands), records,
    content. Repair runs on the array inside each row with higher-order
    functions, so no records are shuffled.
    """
    answers = with_records(latest_answers(responses)).drop("_p")
    joined = pairs.join(answers, "pair", "left")
    reason = (F.when(F.col("status").isNull(), F.lit("no_answer"))
               .when(F.col("status") != 200, F.lit("status"))
               .when(F.col("elements").isNull(), F.lit("bad_body")))
    recs = F.col("elements")
    fixed = F.transform(recs, lambda e: fill_codes(e, F.col("base"), F.col("quote"))["record"])
    content = F.concat(F.lit("["), F.array_join(fixed, ","), F.lit("]"))
    return joined.select(
        "pair", F.concat(F.lit("landing/"), F.col("pair"), F.lit(".json")).alias("path"),
        "response_id", "status", reason.alias("reason"),
        F.when(reason.isNull(), F.size(recs).cast("bigint")).alias("records"),
        F.when(reason.isNull(), content).alias("content"))



# DuckDB SQL over pair_requests: every request line judged and split.
VALIDATE_PAIR_REQUESTS_SQL = """
select request_id, pair, valid,
       case when valid then parts[1] end as base, case when valid then parts[2] end as quote
from (
    select request_id, pair, string_split(pair, '-') as parts,
           coalesce(len(string_split(pair, '-')) = 2 and length(string_split(pair, '-')[1]) > 0
                    and length(string_split(pair, '-')[2]) > 0, false) as valid
    from pair_requests) judged
"""

# DuckDB SQL over api_responses: responses that cannot be landed.
FAILED_FETCH_REPORT_SQL = """
select response_id, pair, requested_at, status, reason, latest from (
    select response_id, pair, requested_at, status,
           case when status <> 200 then 'status'
                when not (json_valid(body) and json_type(body) in ('ARRAY', 'OBJECT'))
                then 'bad_body' end as reason,
           row_number() over (partition by pair order by requested_at desc, response_id desc) = 1
               as latest
    from api_responses) judged
where reason is not null
"""
