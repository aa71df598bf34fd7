"""Loading extract rows into the warehouse: validate, set rejects aside, resolve last-wins, upsert.

Directory rows feed the institution dimension; scorecard rows are first matched against
the dimension (rows naming an unknown institution are orphans, for all four tables), then
split into four table rows that are validated separately. In each table the last accepted
row per key in load order (file arrival, file name, row number) replaces the stored row.

Each load reads its input once, writes the checked rows to a staging folder, and feeds the
rejects, the upserts and the counts from that one staged copy. It keeps repeated rows: they change no
winner, and rejects and counts take each row once, which moves a few narrow columns only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.values import parse_unitid
from campuslake.operators.dedupe import last_wins
from campuslake.operators.upsert import flag_known, upsert, upsert_partitions
from campuslake.operators.validate import compile_spec, conform, rejects, violations, with_parsed_numbers
from campuslake.schema import DIMENSION, FACTS, FINANCIAL, REJECTS, TableSpec
from campuslake.sources.extracts import extract_rows, stamped_rows
from campuslake.store import Warehouse

ORDER_COLUMNS = ["source_file", "row_no", "arrived_at", "raw_unitid"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("orphans", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("superseded", T.LongType()),
    T.StructField("written", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


@dataclass
class TableCounts:
    table_name: str
    rows_read: int
    orphans: int
    rejected: int
    superseded: int
    written: int
    rows_after: int


def summary_frame(spark, counts: list[TableCounts]) -> DataFrame:
    return spark.createDataFrame([tuple(vars(c).values()) for c in counts], SUMMARY_SCHEMA)


def write_rejects(wh: Warehouse, rows: DataFrame, loaded: DataFrame, tables: Sequence[str]) -> None:
    """Record the rejects ``rows`` of the ``loaded`` rows of extract files.

    What earlier loads of the same rows left for ``tables`` is withdrawn, so a row that was corrected
    and now passes has no reject any more.
    """
    touched: list = []
    if wh.exists(REJECTS.name):
        files = loaded.select("source_file").distinct()
        earlier = wh.read(REJECTS.name).where(F.col("table_name").isin(*tables)).join(files, "source_file", "left_semi")
        touched = earlier.select("table_name", "source_file").distinct().collect()
        if touched:
            others = earlier.join(loaded.select("source_file", "row_no").distinct(), ["source_file", "row_no"], "left_anti")
            rows = rows.unionByName(others)
    wh.replace_partitions(REJECTS.name, rows, tuple(f"table_name={r.table_name}/source_file={r.source_file}" for r in touched))


def each_once(checked: DataFrame, **flags: Column) -> DataFrame:
    """``flags`` of every extract row, once for rows that were delivered repeatedly."""
    return checked.select("source_file", "row_no", *[c.alias(n) for n, c in flags.items()]).dropDuplicates(["source_file", "row_no"])


def violations_col(spec: TableSpec) -> str:
    return f"violations__{spec.name}"


# -- directory -------------------------------------------------------------------------------

def check_directory(rows: DataFrame) -> DataFrame:
    """Typed dimension columns and ``violations`` for directory rows from :func:`extract_rows`."""
    return conform(rows, DIMENSION, ORDER_COLUMNS)


def directory_winners(checked: DataFrame) -> DataFrame:
    """The last accepted row per institution."""
    accepted = checked.where(F.size("violations") == 0)
    return last_wins(accepted, list(DIMENSION.key), DIMENSION.value_columns)


def load_directory(wh: Warehouse, extract: DataFrame, manifest: DataFrame) -> TableCounts:
    """Load directory extract rows into the dimension, replacing only the loaded institutions."""
    checked, staging = wh.stage(check_directory(stamped_rows(extract, manifest, "directory")))
    counts = apply_directory(wh, checked)
    wh.remove_staging(staging)
    return counts


def store_directory(wh: Warehouse, checked: DataFrame) -> int:
    """Write rejects and upsert the dimension from checked directory rows, in one transaction; the rows written."""
    winners, staging = wh.stage(directory_winners(checked))
    with wh.transaction():
        write_rejects(wh, rejects(checked, DIMENSION.name).distinct(), checked, [DIMENSION.name])
        wh.write(DIMENSION.name, upsert(wh.read(DIMENSION.name), winners, list(DIMENSION.key)))
    written = winners.count()
    wh.remove_staging(staging)
    return written


def apply_directory(wh: Warehouse, checked: DataFrame) -> TableCounts:
    """Store checked directory rows and count what became of them."""
    written = store_directory(wh, checked)
    row = each_once(checked, accepted=F.size("violations") == 0).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if("accepted").alias("accepted"),
    ).first()
    return TableCounts(DIMENSION.name, row["read"], 0, row["rejected"], row["accepted"] - written,
                       written, wh.count(DIMENSION.name))


# -- scorecard -------------------------------------------------------------------------------

def check_scorecard(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Typed columns of all four fact tables, an ``orphan`` flag and one violations array per table.

    ``rows`` come from :func:`extract_rows` or :func:`stamped_rows`; ``dimension`` is the institution table the
    rows are matched against.
    """
    flagged = flag_known(rows.withColumn("_uid", parse_unitid("unitid")), "_uid", dimension, "unitid")
    values: dict[str, Column] = {}
    arrays = []
    for spec in FACTS:
        spec_values, spec_rules = compile_spec(spec)
        values.update(spec_values)
        arrays.append(violations(spec_rules).alias(violations_col(spec)))
    return with_parsed_numbers(flagged, FACTS).select(
        *ORDER_COLUMNS,
        (~F.col("known")).alias("orphan"),
        *[v.alias(n) for n, v in values.items()],
        *arrays,
    )


def accepted_for(spec: TableSpec) -> Column:
    return ~F.col("orphan") & (F.size(violations_col(spec)) == 0)


def fact_winners(checked: DataFrame, spec: TableSpec) -> DataFrame:
    return last_wins(checked.where(accepted_for(spec)), list(spec.key), spec.value_columns)


def fact_rejects(checked: DataFrame) -> DataFrame:
    """Rejects of all four tables, found in one pass; orphans are not rejects."""

    def broken(spec: TableSpec) -> Column:
        return F.transform(violations_col(spec), lambda rule: F.struct(F.lit(spec.name).alias("table_name"), rule.alias("rule")))

    bad = checked.where(~F.col("orphan") & (F.greatest(*[F.size(violations_col(spec)) for spec in FACTS]) > 0))
    rows = bad.select("source_file", "row_no", F.col("raw_unitid").alias("unitid"), F.inline(F.concat(*map(broken, FACTS))))
    return rows.select("table_name", "source_file", "row_no", "unitid", "rule")


def load_scorecard(wh: Warehouse, extract: DataFrame, manifest: DataFrame,
                   facts: tuple[TableSpec, ...] = FACTS) -> list[TableCounts]:
    """Load scorecard extract rows into the fact tables ``facts``, judged against the stored dimension.

    Rejects are recorded for all four tables.
    """
    rows = stamped_rows(extract, manifest, "scorecard")
    checked, staging = wh.stage(check_scorecard(rows, wh.read(DIMENSION.name)))
    counts = apply_scorecard(wh, checked, facts)
    wh.remove_staging(staging)
    return counts


def store_scorecard(wh: Warehouse, checked: DataFrame, facts: tuple[TableSpec, ...] = FACTS) -> dict[str, int]:
    """Write rejects and upsert the fact tables from checked scorecard rows, in one transaction; the rows written."""
    written = {}
    with wh.transaction():
        write_rejects(wh, fact_rejects(checked).distinct(), checked, [spec.name for spec in FACTS])
        for spec in facts:
            winners, staging = wh.stage(fact_winners(checked, spec))
            wh.replace_partitions(spec.name, upsert_partitions(wh.read(spec.name), winners, list(spec.key), "year"))
            written[spec.name] = winners.count()
            wh.remove_staging(staging)
    return written


def apply_scorecard(wh: Warehouse, checked: DataFrame, facts: tuple[TableSpec, ...] = FACTS) -> list[TableCounts]:
    """Store checked scorecard rows and count what became of them."""
    written = store_scorecard(wh, checked, facts)
    aggs = [F.count(F.lit(1)).alias("read"), F.count_if(F.col("orphan")).alias("orphans")]
    for spec in facts:
        aggs += [
            F.count_if(~F.col("orphan") & ~F.col(spec.name)).alias(f"rejected_{spec.name}"),
            F.count_if(spec.name).alias(f"accepted_{spec.name}"),
        ]
    row = each_once(checked, orphan=F.col("orphan"), **{spec.name: accepted_for(spec) for spec in facts}).agg(*aggs).first()
    return [
        TableCounts(spec.name, row["read"], row["orphans"], row[f"rejected_{spec.name}"],
                    row[f"accepted_{spec.name}"] - written[spec.name], written[spec.name], wh.count(spec.name))
        for spec in facts
    ]


# A release of default rates holds these columns of the financial table only.
DEFAULT_RATES = TableSpec(
    name=FINANCIAL.name, key=FINANCIAL.key, partition_by=FINANCIAL.partition_by,
    fields=tuple(FINANCIAL.field(name) for name in (*FINANCIAL.key, "cdr2", "cdr3")),
)


def refresh_default_rates(wh: Warehouse, extract: DataFrame, manifest: DataFrame) -> None:
    """Set the default rates of stored financial rows from a release, keeping tuition and salary.

    Other columns of ``extract`` are neither checked nor stored. An institution and year without a stored row
    gets one that holds the rates only; rows of unknown institutions are dropped.
    """
    supplied = extract.select("source_file", "row_no", "unitid", "cdr2", "cdr3")
    rows = extract_rows(supplied, manifest, "scorecard").withColumn("_uid", parse_unitid("unitid"))
    known = flag_known(rows, "_uid", wh.read(DIMENSION.name), "unitid").where("known")
    checked, staging = wh.stage(conform(known, DEFAULT_RATES, ORDER_COLUMNS))
    accepted = checked.where(F.size("violations") == 0)
    winners, rates = wh.stage(last_wins(accepted, list(DEFAULT_RATES.key), DEFAULT_RATES.value_columns))
    with wh.transaction():
        write_rejects(wh, rejects(checked, DEFAULT_RATES.name), checked, [DEFAULT_RATES.name])
        wh.replace_partitions(FINANCIAL.name, upsert_partitions(wh.read(FINANCIAL.name), winners, list(FINANCIAL.key), "year"))
    wh.remove_staging(staging)
    wh.remove_staging(rates)


def file_counts(checked: DataFrame, family: str) -> DataFrame:
    """Per source file: rows read, orphans, rows rejected for at least one table, and accepted rows."""
    if family == "directory":
        bad = F.size("violations") > 0
        orphan = F.lit(False)
    else:
        orphan = F.col("orphan")
        bad = ~orphan & F.greatest(*[F.size(violations_col(s)) > 0 for s in FACTS])
    return each_once(checked, orphan=orphan, bad=bad).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("orphan").alias("orphans"),
        F.count_if("bad").alias("rejected_rows"),
        F.count_if(~F.col("orphan") & ~F.col("bad")).alias("accepted_rows"),
    )

