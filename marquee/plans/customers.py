"""A clean customer table from exported records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import is_empty_record
from marquee.session import work_dir
from marquee.sources import snapshots
from marquee.sources.tables import read_requests

#: The exported columns and the names they get.
COLUMNS = {"CustomerId": "customer_id", "FirstName": "first_name", "LastName": "last_name", "Segment": "segment",
           "Region": "region", "Email": "email", "JoinedOn": "joined_on"}


def split_customers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers, rejected) from ``records`` (seq, fields), one row for each seq.

    Empty records and repeats of the header, in any case, are left out. The
    others must have a field for each column and an id of 1 to 18 digits; if not,
    they are rejected with the reason. A customer has the values of its newest
    record as they are, also where they are null, and the number of its records.
    """
    fields = F.col("fields")
    header = F.array(*(F.lit(name.lower()) for name in COLUMNS))
    repeated = F.coalesce(F.transform(fields, F.lower).eqNullSafe(header), F.lit(False))
    reason = (F.when(F.size(fields) != len(COLUMNS), "wrong number of fields")
              .when(~F.coalesce(F.get(fields, F.lit(0)).rlike(r"^[0-9]{1,18}\z"), F.lit(False)), "no customer id"))
    checked = records.select("seq", "fields").where(~is_empty_record(fields) & ~repeated).withColumn("reason", reason)
    names = list(COLUMNS.values())
    newest = F.max_by("fields", "seq").alias("fields")
    # Only accepted records get this far, but a cast may be tried before the filter.
    customers = (checked.where("reason is null").groupBy(F.get(fields, F.lit(0)).try_cast("bigint").alias("customer_id"))
                 .agg(newest, F.max("seq").alias("seq"), F.count("seq").alias("records"))
                 .select("customer_id", *(F.get(fields, F.lit(k)).alias(names[k]) for k in range(1, len(names))),
                         "seq", "records"))
    return customers, checked.where("reason is not null")


def load_customers(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write each customer's newest record as a table, and the unusable records beside it; return the customers."""
    customers, rejected = split_customers(read_requests(spark, base, "export_records"))
    path = snapshots.write_version(spark, out_root or work_dir(spark, "customers"),
                                   {"customers": customers, "rejected": rejected})
    return snapshots.read_version_table(spark, path, "customers")


LOAD_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, fields FROM export_records),
a AS (SELECT seq, fields, TRY_CAST(fields[1] AS BIGINT) AS customer_id FROM r
      WHERE len(fields) = 7 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')),
n AS (SELECT customer_id, arg_max(fields, seq) AS f, max(seq) AS seq, count(*) AS records FROM a GROUP BY 1)
SELECT customer_id, {', '.join(f'f[{k}] AS {name}' for k, name in enumerate(COLUMNS.values(), 1) if k > 1)}, seq, records
FROM n
"""
