"""The persons behind governed records: which records belong to the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graph import components, stored
from ..functions.names import stripped


def data_subjects(records: DataFrame) -> DataFrame:
    """The group of records that share an email address or SSN with each record, directly or over others.

    An SSN counts if it has nine digits beside spaces and hyphens, an email
    address if it looks like one; case and surrounding white space don't
    matter. Each record is linked to the smallest one with the same value,
    so a value that very many records share gives no more links than records.
    Records without a RECORD_ID are left out.
    """
    email = F.lower(stripped("EMAIL"))
    ssn = F.regexp_replace("SSN", "[ -]", "")
    keys = F.array(F.when(email.rlike(r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"), F.concat(F.lit("email "), email)),
                   F.when(ssn.rlike(r"\A[0-9]{9}\z"), F.concat(F.lit("ssn "), ssn)))
    known = records.filter(F.col("RECORD_ID").isNotNull())
    held = stored(known.select("RECORD_ID", F.explode(keys).alias("KEY")).filter(F.col("KEY").isNotNull()), "subject_keys")
    first = held.groupBy("KEY").agg(F.min("RECORD_ID").alias("a"))
    found = components(held.join(first, "KEY").select("a", F.col("RECORD_ID").alias("b")))
    grouped = (known.select("RECORD_ID").distinct().join(found, F.col("RECORD_ID") == F.col("node"), "left")
               .select("RECORD_ID", F.coalesce("root", "RECORD_ID").alias("SUBJECT_ID")))
    sizes = grouped.groupBy("SUBJECT_ID").agg(F.count(F.lit(1)).alias("SUBJECT_RECORDS"))
    return grouped.join(sizes, "SUBJECT_ID").select("RECORD_ID", "SUBJECT_ID", "SUBJECT_RECORDS")
