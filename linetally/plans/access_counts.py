"""Hit counts per IP within a time range: per-file counts, totals and top IPs.

``begin`` and ``end`` are inclusive, and an unparseable bound raises before anything is written. ``lenient`` applies
legacy timestamp parsing to both rows and bounds. The publishing jobs compute their counts before overwriting any
output, so a run that fails on its input leaves the previous results intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import file_stem
from linetally.operators.counting import count_by_key, count_by_source_key, merge_counts
from linetally.operators.logs import parse_hits_between, parse_hits
from linetally.operators.ordering import sort_by_count_desc, sort_by_key
from linetally.operators.ranking import top_count_levels
from linetally.operators.rows import OnMalformed
from linetally.operators.skew import with_group_totals
from linetally.sinks.tables import replace_table
from linetally.sinks.text import replace_output
from linetally.sources.text import read_published_counts
from linetally.storage import paths
from linetally.storage.scratch import checkpoint

# Time range of the recurring report. Legacy timestamp parsing reads the start time as 00:10:27.
STANDARD_RANGE = ("2016-9-27 12:10:27", "2016-9-27 16:10:27")
# Number of count levels in top lists published with legacy timestamp parsing.
LEGACY_LEVELS = 11

PER_SOURCE = "per_source"
PER_FILE = "per_file"
TOTALS = "totals"
TOP = "top"


def access_counts_per_source(
    log: DataFrame,
    begin: str,
    end: str,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Count hits per file and IP, as ``[source_file, source, ip, cnt]``. Files with the same stem are not merged."""
    counts = count_by_source_key(
        parse_hits_between(log, begin, end, lenient, on_malformed), "ip"
    )
    return counts.select(
        "source_file", file_stem(F.col("source_file")).alias("source"), "ip", "cnt"
    )


def access_totals(
    log: DataFrame,
    begin: str,
    end: str,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Count hits per IP across all files, as ``[ip, cnt]`` sorted by IP."""
    return sort_by_key(
        count_by_key(parse_hits_between(log, begin, end, lenient, on_malformed), "ip"),
        "ip",
    )


def top_ips(
    log: DataFrame,
    begin: str,
    end: str,
    levels: int = 10,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return ``[ip, cnt]`` for the IPs in the top count levels, sorted by count descending."""
    return _get_top_ips(access_totals(log, begin, end, lenient, on_malformed), levels)


def with_ip_totals(per_file_counts: DataFrame) -> DataFrame:
    """Add ``ip_total``, each IP's total across all files, to the per-file counts."""
    return with_group_totals(per_file_counts, ["ip"], ip_total=F.sum("cnt"))


def publish_counts_per_source(
    log: DataFrame,
    output: str,
    begin: str,
    end: str,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Count hits per file and IP, and write ``ip,cnt`` lines to ``per_source/source=<stem>``."""
    counts = checkpoint(
        access_counts_per_source(log, begin, end, lenient, on_malformed)
    )
    replace_output(
        counts.drop("source_file"), paths.join(output, PER_SOURCE), by="source"
    )
    return counts


def publish_totals_of_sources(spark: SparkSession, output: str) -> DataFrame:
    """Sum the existing ``per_source`` counts into ``totals``, failing on any malformed count."""
    partial_counts = read_published_counts(
        spark, paths.join(output, PER_SOURCE)
    ).withColumnRenamed("key", "ip")
    return _publish_totals(merge_counts(partial_counts, "ip"), output)


def publish_access_totals(
    log: DataFrame,
    output: str,
    begin: str,
    end: str,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Publish per-file counts to ``per_source``, then per-IP totals to ``totals``."""
    per_file_counts = publish_counts_per_source(
        log, output, begin, end, lenient, on_malformed
    )
    return _publish_totals(merge_counts(per_file_counts, "ip"), output)


def publish_top_ips(
    log: DataFrame,
    output: str,
    begin: str,
    end: str,
    levels: int = 10,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Publish every IP's hit count to ``totals`` and the top IPs, including ties, to ``top``."""
    totals = checkpoint(access_totals(log, begin, end, lenient, on_malformed))
    top_counts = checkpoint(_get_top_ips(totals, levels))
    replace_output(totals, paths.join(output, TOTALS))
    replace_output(top_counts, paths.join(output, TOP))
    return top_counts


def publish_landing_counts(log: DataFrame, output: str) -> DataFrame:
    """Count all hits in a landing directory of many small logs, and publish the ``per_file`` table and ``totals``.

    The per-file counts go in a single table, since partitioning by source would recreate the small files problem.
    Returns ``[source_file, ip, cnt, ip_total]``.
    """
    per_file_counts = replace_table(
        count_by_source_key(parse_hits(log), "ip"), paths.join(output, PER_FILE)
    )
    replace_output(
        sort_by_key(merge_counts(per_file_counts, "ip"), "ip"),
        paths.join(output, TOTALS),
    )
    return with_ip_totals(per_file_counts)


def _get_top_ips(totals: DataFrame, levels: int) -> DataFrame:
    return sort_by_count_desc(
        top_count_levels(totals, levels).select("ip", "cnt"), "ip"
    )


def _publish_totals(totals: DataFrame, output: str) -> DataFrame:
    sorted_totals = checkpoint(sort_by_key(totals, "ip"))
    replace_output(sorted_totals, paths.join(output, TOTALS))
    return sorted_totals
