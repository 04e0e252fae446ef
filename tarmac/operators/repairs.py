"""Repair codes and scheduled times that are only spelled differently."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clock_time, trim_space
from tarmac.functions.flights import WHITE_SPACE_SQL
from tarmac.operators.common import small_side


def flight_code_repair(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flight reports with known codes and clock times in one spelling.

    A code that isn't listed, but would be without surrounding white space and
    with its ASCII letters in upper case, becomes the listed one.  Clock times
    such as ``530``, ``530.0``, `` 530 `` and ``5:30`` become ``0530``.  What
    can't be repaired stays as it is, and every row is kept.
    ``codes_repaired`` counts the codes of the row that changed.
    """
    airport_codes = airports.select(F.col("airport_code").alias("code")).distinct()
    carrier_codes = carriers.select(F.col("carrier_code").alias("code")).distinct()
    out, changed = flights, F.lit(0)
    for column, codes in {"origin": airport_codes, "dest": airport_codes, "op_unique_carrier": carrier_codes}.items():
        same, fixed = f"_same_{column}", f"_fixed_{column}"
        cleaned = F.translate(trim_space(column), string.ascii_lowercase, string.ascii_uppercase)
        out = out.join(small_side(codes.withColumnRenamed("code", same)), F.col(column) == F.col(same), "left")
        out = out.join(small_side(codes.withColumnRenamed("code", fixed)), cleaned == F.col(fixed), "left")
        changed = changed + (F.col(same).isNull() & F.col(fixed).isNotNull()).cast("int")
        out = out.withColumn(f"_new_{column}", F.coalesce(same, fixed, column))
    new = {"crs_dep_time": F.coalesce(clock_time(), "crs_dep_time")} | {c: F.col(f"_new_{c}") for c in ("origin", "dest", "op_unique_carrier")}
    return out.select(*[new.get(c, F.col(c)).alias(c) for c in flights.columns], changed.alias("codes_repaired"))


# --- reference SQL (DuckDB) for the checks ---------------------------------


def _code_sql(column: str, listed: str) -> str:
    cleaned = f"upper(trim({column}, {WHITE_SPACE_SQL}))"
    return f"CASE WHEN {column} NOT IN ({listed}) AND {cleaned} IN ({listed}) THEN {cleaned} ELSE {column} END"


_CODES_SQL = {
    "origin": _code_sql("origin", "SELECT airport_code FROM airports"),
    "dest": _code_sql("dest", "SELECT airport_code FROM airports"),
    "op_unique_carrier": _code_sql("op_unique_carrier", "SELECT carrier_code FROM carriers"),
}

FLIGHT_CODE_REPAIR_SQL = f"""
WITH t AS (SELECT *, trim(crs_dep_time, {WHITE_SPACE_SQL}) AS txt FROM flight_records),
c AS (SELECT *, CASE WHEN regexp_full_match(txt, '[0-9]{{1,4}}(\\.0)?') THEN CAST(split_part(txt, '.', 1) AS INTEGER)
                     WHEN regexp_full_match(txt, '[0-9]{{1,2}}:[0-9]{{2}}')
                     THEN 100 * CAST(split_part(txt, ':', 1) AS INTEGER) + CAST(split_part(txt, ':', 2) AS INTEGER) END AS hhmm,
             {", ".join(f"{sql} AS new_{c}" for c, sql in _CODES_SQL.items())} FROM t)
SELECT * EXCLUDE (txt, hhmm, new_origin, new_dest, new_op_unique_carrier)
         REPLACE (new_origin AS origin, new_dest AS dest, new_op_unique_carrier AS op_unique_carrier,
                  CASE WHEN hhmm < 2400 AND hhmm % 100 < 60 THEN printf('%04d', hhmm) ELSE crs_dep_time END AS crs_dep_time),
       CAST({" + ".join(f"coalesce(new_{c} <> c.{c}, false)::INT" for c in _CODES_SQL)} AS INTEGER) AS codes_repaired
FROM c
"""
