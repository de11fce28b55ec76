"""Saved responses of a paged JSON API, turned into raw tables.

Each saved response is one row: dataset, request offset and limit, fetch
time, HTTP status and payload (a JSON array of records whose values are all
strings; absent fields are omitted). Parsing, de-duplication of retried and
refetched pages, and record numbering all run as Spark jobs: only page
metadata (one row per page) passes through windows, while records are
exploded in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<map<string,string>>"
MAX_ATTEMPTS = 5


def retryable(status: Column) -> Column:
    """429 and 5xx responses are worth retrying; other failures are final."""
    return (status == 429) | status.between(500, 599)


def served_pages(pages: DataFrame, datasets: Sequence[str] | None = None) -> DataFrame:
    """One successful response per (dataset, offset): the earliest fetch, ties by smallest page id.

    Failed responses add nothing and a page fetched twice counts once.
    """
    ok = pages.where(F.col("http_status") == 200)
    if datasets is not None:
        ok = ok.where(F.col("dataset").isin(*datasets))
    w = Window.partitionBy("dataset", "request_offset").orderBy("fetched_at", "page_id")
    first = ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.withColumn("_records", F.from_json("payload", RECORDS_SCHEMA))


def page_chain(served: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The pages a paged read visits, with the position of each page's first record.

    Reading starts at offset 0 and goes up in offset order; it stops after
    the first short page, when the next offset has no page, or once
    ``max_rows`` records are read. A page follows another if that one ends
    where it starts, so a join on the next offset finds the first gap and no
    task sees all pages of a dataset.
    """
    meta = served.select(
        "dataset", "request_offset", "request_limit",
        F.coalesce(F.size("_records"), F.lit(0)).cast("bigint").alias("_n"),
        F.col("request_offset").cast("bigint").alias("_start"),
    )
    ends = meta.where("_n > 0").select("dataset", (F.col("_start") + F.col("_n")).alias("_start"))
    gaps = meta.where("_start != 0").join(ends, ["dataset", "_start"], "left_anti")
    short = meta.where(F.col("_n") < F.col("request_limit"))
    # Reading stops before the first gap and after the first short page.
    stops = gaps.select("dataset", F.col("_start").alias("_stop")).unionByName(short.select("dataset", (F.col("_start") + 1).alias("_stop")))
    first = stops.groupBy("dataset").agg(F.min("_stop").alias("_stop"))
    # One row for each dataset, so it is small however many pages there are.
    chain = meta.join(F.broadcast(first), "dataset", "left").where(F.col("_stop").isNull() | (F.col("_start") < F.col("_stop")))
    if max_rows is not None:
        chain = chain.where(F.col("_start") < F.lit(max_rows))
    return chain.drop("_stop")


def paged_records(served: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Records of the visited pages in reading order: dataset, position (0-based) and the record map."""
    chain = page_chain(served, max_rows).select("dataset", "request_offset", "_start")
    pages = served.select("dataset", "request_offset", "_records").join(chain, ["dataset", "request_offset"])
    exploded = pages.select("dataset", "_start", F.posexplode("_records").alias("_i", "record"))
    records = exploded.select("dataset", (F.col("_start") + F.col("_i")).alias("position"), "record")
    if max_rows is not None:
        records = records.where(F.col("position") < F.lit(max_rows))
    return records


def check_fetches(pages: DataFrame, dataset: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Offsets that make a paged read fail, with why.

    A final (non-retryable) failure before any success fails at once; an
    offset still unserved after ``max_attempts`` retryable failures fails too.
    """
    rows = pages.where(F.col("dataset") == dataset)
    per_offset = rows.groupBy("request_offset").agg(
        F.min(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("_first_ok"),
        F.min(F.when((F.col("http_status") != 200) & ~retryable(F.col("http_status")), F.col("fetched_at"))).alias("_final"),
        F.count_if(retryable(F.col("http_status"))).alias("_retryable"),
    )
    final_first = F.col("_final").isNotNull() & (F.col("_first_ok").isNull() | (F.col("_final") < F.col("_first_ok")))
    exhausted = F.col("_first_ok").isNull() & (F.col("_retryable") >= max_attempts)
    reason = F.when(final_first, F.lit("final error")).when(exhausted, F.lit("retries exhausted"))
    return per_offset.select("request_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


class PageFetchError(RuntimeError):
    """A page inside a paged read could not be fetched."""


def paged_scan(pages: DataFrame, dataset: str, max_rows: int | None = None, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Records of one dataset in reading order, all of them or the first ``max_rows``.

    Before the records are returned, the offsets the read reaches are checked:
    one whose fetches ended in a final error, or that stayed unserved after
    ``max_attempts`` retries, raises ``PageFetchError``. The check collects at
    most one offending offset.
    """
    served = served_pages(pages, [dataset])
    chain = page_chain(served, max_rows)
    reach = chain.select(F.coalesce(F.max(F.col("_start") + F.col("_n")), F.lit(0))).scalar()
    bad = check_fetches(pages, dataset, max_attempts).where(F.col("request_offset") <= reach)
    if max_rows is not None:
        bad = bad.where(F.col("request_offset") < F.lit(max_rows))
    failed = bad.orderBy("request_offset").limit(1).collect()
    if failed:
        raise PageFetchError(f"{dataset} page at offset {failed[0]['request_offset']}: {failed[0]['reason']}")
    return paged_records(served, max_rows)


def record_keys(records: DataFrame) -> DataFrame:
    """Distinct keys per dataset over all records."""
    return records.select("dataset", F.explode(F.map_keys("record")).alias("field")).distinct()


def column_names(fields: Sequence[str]) -> dict[str, str]:
    """A column name for each field, such that no two differ only in case.

    Of fields that do, the lower-case one, or else the first in order, keeps its
    name; the others get ``_2``, ``_3`` and so on.
    """
    names: dict[str, str] = {}
    taken = {f.lower() for f in fields}
    seen = set()
    for field in sorted(fields, key=lambda f: (f.lower(), f != f.lower(), f)):
        name, k = field, 2
        while field.lower() in seen and name.lower() in taken:
            name, k = f"{field}_{k}", k + 1
        seen.add(field.lower())
        taken.add(name.lower())
        names[field] = name
    return names


def land_records(records: DataFrame, fields: Sequence[str], extracted_at=None) -> DataFrame:
    """One all-string column per field (NULL where a record lacks it), optionally stamped with a run time."""
    names = column_names(fields)
    cols = [F.col("record").getItem(f).alias(names[f]) for f in fields]
    if extracted_at is not None:
        cols.append(F.lit(extracted_at).cast("timestamp").alias("_extracted_at"))
    return records.select(*cols)


def landing_summary(pages: DataFrame) -> DataFrame:
    """Per dataset: records landed, distinct fields and pages (offsets) used."""
    served = served_pages(pages)
    records = served.select("dataset", F.explode("_records").alias("record"))
    counts = served.groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("pages"))
    recs = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("records"))
    keys = record_keys(records).groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("fields"))
    out = counts.join(recs, "dataset", "left").join(keys, "dataset", "left")
    return out.select(
        "dataset",
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
        F.coalesce("fields", F.lit(0)).alias("fields"),
        "pages",
    )


def schema_discovery(records: DataFrame) -> DataFrame:
    """Every field per dataset with its first example (cut to 44 characters) and how often it occurs."""
    entries = records.select("dataset", "position", F.explode("record").alias("field", "value"))
    per_field = entries.groupBy("dataset", "field").agg(
        F.substring(F.min_by("value", "position"), 1, 44).alias("example"),
        F.count(F.lit(1)).alias("records_with_field"),
    )
    totals = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("record_count"))
    w = Window.partitionBy("dataset")
    with_count = per_field.withColumn("field_count", F.count(F.lit(1)).over(w).cast("int"))
    return with_count.join(totals, "dataset").select(
        "dataset", "field", "example", "records_with_field", "field_count", "record_count"
    )


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per dataset: responses, offsets asked and served, failures, refetches and unserved offsets."""
    per_offset = pages.groupBy("dataset", "request_offset").agg(
        F.count(F.lit(1)).alias("_responses"),
        F.count_if(F.col("http_status") == 200).alias("_ok"),
        F.count_if(retryable(F.col("http_status"))).alias("_failed"),
    )
    return per_offset.groupBy("dataset").agg(
        F.sum("_responses").cast("bigint").alias("responses"),
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(F.col("_ok") > 0).alias("served_offsets"),
        F.sum("_failed").cast("bigint").alias("failed_responses"),
        F.sum(F.greatest(F.col("_ok") - 1, F.lit(0))).cast("bigint").alias("refetches"),
        F.count_if(F.col("_ok") == 0).alias("unserved_offsets"),
    )


# Reference SQL (DuckDB dialect) for the saved-page jobs.
_SERVED_SQL = """
select * from api_pages where http_status = 200
qualify row_number() over (partition by dataset, request_offset order by fetched_at, page_id) = 1
"""

_CHAIN_SQL = f"""
with m as (select dataset, request_offset, request_limit, json_array_length(payload) as n, payload from ({_SERVED_SQL})),
w as (select *, coalesce(sum(n) over (partition by dataset order by request_offset
        rows between unbounded preceding and 1 preceding), 0) as start from m),
w2 as (select *,
  max(case when request_offset <> start then 1 else 0 end) over (partition by dataset order by request_offset rows unbounded preceding) as broken,
  coalesce(max(case when n < request_limit then 1 else 0 end) over (partition by dataset order by request_offset
    rows between unbounded preceding and 1 preceding), 0) as ended
  from w)
select * from w2 where broken = 0 and ended = 0
"""

_RECORDS_SQL = f"""
select dataset, start + i - 1 as position, rec from (
  select dataset, start, unnest(json_extract(payload, '$[*]')) as rec, generate_subscripts(json_extract(payload, '$[*]'), 1) as i
  from ({_CHAIN_SQL})
)
"""

PAGED_SCAN_SQL = f"""
select position::bigint as position, json_extract_string(rec, '$."kenteken"') as kenteken
from ({_RECORDS_SQL}) where dataset = 'vehicles' and position < 300000
"""

SCHEMA_DISCOVERY_SQL = f"""
with r as (select * from ({_RECORDS_SQL}) where dataset in ('vehicles', 'fuel', 'body')),
e as (select dataset, position, unnest(json_keys(rec)) as field, rec from r),
f as (select dataset, field, substr(arg_min(json_extract_string(rec, '$."' || field || '"'), position), 1, 44) as example,
        count(*)::bigint as records_with_field from e group by 1, 2)
select f.dataset, f.field, f.example, f.records_with_field,
  (count(*) over (partition by f.dataset))::int as field_count,
  (select count(*) from r where r.dataset = f.dataset)::bigint as record_count
from f
"""

API_PAGES_LAND_SQL = f"""
with s as ({_SERVED_SQL}),
r as (select dataset, unnest(json_extract(payload, '$[*]')) as rec from s),
k as (select dataset, count(distinct field) as fields from (select dataset, unnest(json_keys(rec)) as field from r) group by 1),
c as (select dataset, count(*) as records from r group by 1),
p as (select dataset, count(*) as pages from s group by 1)
select p.dataset, coalesce(c.records, 0)::bigint as records, coalesce(k.fields, 0)::int as fields, p.pages::int as pages
from p left join c using (dataset) left join k using (dataset)
"""

PAGE_FETCH_AUDIT_SQL = """
with o as (
  select dataset, request_offset, count(*) as n, count(*) filter (where http_status = 200) as ok,
    count(*) filter (where http_status = 429 or http_status between 500 and 599) as failed
  from api_pages group by 1, 2
)
select dataset, sum(n)::bigint as responses, count(*)::bigint as offsets,
  count(*) filter (where ok > 0)::bigint as served_offsets, sum(failed)::bigint as failed_responses,
  sum(greatest(ok - 1, 0))::bigint as refetches, count(*) filter (where ok = 0)::bigint as unserved_offsets
from o group by 1
"""

APPEND_NEW_COLUMNS_SQL = f"""
with t as (select * from register_vehicles where _extracted_at = (select max(_extracted_at) from register_vehicles)),
tc as (select column_name from (describe register_vehicles)),
tn as (select name as column_name, count(*) as n
       from (unpivot (select columns(*)::varchar from t) on columns(*) into name name value v) group by 1),
r as (select unnest(json_extract(payload, '$[*]')) as rec from ({_SERVED_SQL}) where dataset = 'vehicles'),
bn as (select field as column_name, count(*) as n from (select unnest(json_keys(rec)) as field from r) group by 1),
names as (select column_name from tc union select column_name from bn)
select names.column_name,
  names.column_name in (select column_name from tc) as in_table,
  names.column_name in (select column_name from bn) as in_batch,
  (coalesce(tn.n, 0) + coalesce(bn.n, 0))::bigint as non_null
from names left join tn using (column_name) left join bn using (column_name)
"""
