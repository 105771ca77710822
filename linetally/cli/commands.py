"""CLI command registry. A job's docstring is its help text, and its non-I/O parameters become CLI options."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from linetally.cli import inputs
from linetally.graph import (
    communities,
    components,
    cores,
    degrees,
    distances,
    pagerank,
    shared_referrers,
    triangles,
)
from linetally.learning import (
    activity_clusters,
    forecast,
    link_suggestions,
    robots,
    themes,
    topic_classifier,
)
from linetally.operators.pairs import swap_pairs
from linetally.operators.words import normalize_text
from linetally.plans import (
    access_counts,
    inversion,
    log_loading,
    range_counts,
    resumable,
    running_totals,
    saved_counts,
    uploads,
    word_counts,
    word_index,
)
from linetally.reports import log_quality, traffic, visitors, vocabulary
from linetally.sinks.tables import write_table
from linetally.sinks.text import write_delimited
from linetally.sketches import distinct_ips, heavy_ips, load_quantiles, reach
from linetally.sketches.word_counts import publish_word_summary
from linetally.sources.synthetic import generate_ip_log
from linetally.streaming import counts, feed, sessions, windows
from linetally.streaming.inversion import live_inversion


@dataclass(frozen=True)
class Command:
    """A job and the readers for its primary input and any additional named inputs.

    If the job has no ``output`` parameter, it returns a DataFrame that is saved with ``write``.
    """

    job: Callable[..., DataFrame | None]
    read: inputs.Reader | None
    also_read: Mapping[str, inputs.Reader] = field(default_factory=dict)
    write: Callable[[DataFrame, str], None] = write_table
    preset: Mapping[str, object] = field(default_factory=dict)


_BEGIN, _END = access_counts.STANDARD_RANGE
_LEGACY_TIME_OPTIONS = {"begin": _BEGIN, "end": _END, "lenient": True}

COMMANDS = {
    # Words
    "word-count-space": Command(
        word_counts.word_count_space, inputs.lines, write=write_delimited
    ),
    "word-count-whitespace": Command(
        word_counts.word_count_whitespace, inputs.lines, write=write_delimited
    ),
    "word-frequency-ranked": Command(word_counts.publish_word_ranking, inputs.lines),
    "normalize-text": Command(
        normalize_text, inputs.located_lines, preset={"col": "line"}
    ),
    "tokenizer-comparison": Command(vocabulary.tokenizer_comparison, inputs.lines),
    "inverted-word-index": Command(word_index.publish_word_index, inputs.located_lines),
    "distinctive-words-per-source": Command(vocabulary.distinctive_words, inputs.lines),
    "bigram-counts": Command(vocabulary.bigram_counts, inputs.lines),
    "word-cooccurrence": Command(vocabulary.word_cooccurrence, inputs.lines),
    "word-frequency-spectrum": Command(
        vocabulary.word_frequency_spectrum, inputs.lines
    ),
    # Access counts
    "access-counts-per-source": Command(
        access_counts.publish_counts_per_source, inputs.lines
    ),
    "access-totals": Command(access_counts.publish_access_totals, inputs.lines),
    "access-totals-from-sources": Command(
        access_counts.publish_totals_of_sources, None
    ),
    "access-totals-compat": Command(
        access_counts.publish_access_totals, inputs.lines, preset=_LEGACY_TIME_OPTIONS
    ),
    "top-ips": Command(access_counts.publish_top_ips, inputs.lines),
    "top-ips-compat": Command(
        access_counts.publish_top_ips,
        inputs.lines,
        preset={**_LEGACY_TIME_OPTIONS, "levels": access_counts.LEGACY_LEVELS},
    ),
    "access-counts-from-files": Command(
        access_counts.publish_landing_counts, inputs.raw_files
    ),
    "access-counts-per-range": Command(
        range_counts.publish_range_counts,
        inputs.lines,
        {"ranges": inputs.table("time_ranges")},
    ),
    "access-totals-resumable": Command(
        resumable.count_in_groups, inputs.unopened_files
    ),
    "upsert-ip-totals": Command(
        running_totals.upsert_ip_totals, inputs.unopened_files, {"saved": inputs.lines}
    ),
    "refresh-uploaded-files": Command(
        uploads.refresh_uploaded_files,
        inputs.table("log_uploads"),
        {"originals": inputs.lines},
    ),
    # Log lines
    "read-lines-with-source": Command(write_table, inputs.numbered_raw_files),
    "import-lines": Command(write_table, inputs.located_lines),
    "load-access-log": Command(log_loading.load_access_log, inputs.located_lines),
    "extract-time-range": Command(log_loading.extract_time_range, inputs.located_lines),
    "parse-event-time-lenient": Command(
        log_quality.compare_clocks, inputs.located_lines
    ),
    "log-quality-report": Command(log_quality.log_quality_report, inputs.located_lines),
    "access-totals-distinct-lines": Command(
        log_quality.distinct_line_totals, inputs.hits
    ),
    "generate-ip-log": Command(
        generate_ip_log, None, write=partial(write_delimited, sep=" ")
    ),
    # Saved counts
    "merge-saved-counts": Command(
        saved_counts.merge_saved_counts, inputs.located_lines
    ),
    "top-saved-counts": Command(saved_counts.top_saved_counts, inputs.lines),
    "validate-saved-counts": Command(
        saved_counts.validate_saved_counts, inputs.located_lines
    ),
    "compact-saved-counts": Command(
        saved_counts.compact_saved_counts, inputs.sourced_lines
    ),
    "counts-sequence-file": Command(
        saved_counts.export_sequence_files, inputs.located_lines
    ),
    "total-sequence-files": Command(saved_counts.total_records, inputs.sequence_files),
    # Traffic
    "top-ips-per-source": Command(traffic.top_ips_per_source, inputs.hits),
    "top-ips-daily-movement": Command(traffic.top_ips_daily_movement, inputs.hits),
    "hourly-traffic": Command(traffic.hourly_traffic, inputs.hits),
    "subnet-rollup": Command(traffic.subnet_rollup, inputs.hits),
    "ip-traffic-concentration": Command(traffic.traffic_concentration, inputs.hits),
    "ip-source-lists": Command(visitors.ip_source_lists, inputs.hits),
    "ip-sessions": Command(visitors.ip_sessions, inputs.hits),
    "ip-peak-rate": Command(visitors.ip_peak_rate, inputs.hits),
    "ip-retention": Command(visitors.ip_retention, inputs.hits),
    # Pairs
    "swap-pairs": Command(swap_pairs, inputs.located_pairs),
    "invert-pairs": Command(
        inversion.invert_pairs, inputs.pairs, write=inversion.write_lists
    ),
    "invert-pairs-paged": Command(
        inversion.invert_pairs_paged, inputs.pairs, write=inversion.write_lists
    ),
    "node-degrees": Command(degrees.node_degrees, inputs.links),
    "node-triangles": Command(triangles.node_triangles, inputs.links),
    "co-referenced-values": Command(
        shared_referrers.co_referenced_values, inputs.links
    ),
    "pair-pagerank": Command(pagerank.pagerank, inputs.links),
    "pair-components": Command(components.connected_components, inputs.links),
    "pair-communities": Command(communities.communities, inputs.links),
    "pair-dense-core": Command(cores.dense_core, inputs.links),
    "hops-to-top-value": Command(distances.hops_to_top_value, inputs.links),
    # Streaming
    "stream-word-count": Command(counts.live_word_counts, inputs.arriving_lines),
    "stream-access-counts-per-source": Command(
        counts.live_access_counts, inputs.arriving_lines
    ),
    "stream-rate-alerts": Command(windows.live_rate_alerts, inputs.arriving_lines),
    "stream-invert-pairs": Command(live_inversion, inputs.arriving_pairs),
    "stream-log-ingest": Command(feed.ingest_feed, inputs.feed),
    "stream-top-ips": Command(counts.live_top_ips, inputs.feed),
    "stream-window-counts": Command(windows.live_window_counts, inputs.feed),
    "stream-ip-sessions": Command(sessions.live_sessions, inputs.feed),
    "stream-new-ips": Command(
        counts.live_new_ips, inputs.feed, {"saved": inputs.lines}
    ),
    # Approximate aggregations
    "approx-distinct-ips": Command(distinct_ips.publish_ip_summaries, inputs.hits),
    "approx-heavy-ips": Command(heavy_ips.heavy_ips, inputs.hits),
    "approx-ip-load-quantiles": Command(load_quantiles.ip_load_quantiles, inputs.hits),
    "approx-word-counts": Command(publish_word_summary, inputs.lines),
    "approx-indirect-referrers": Command(reach.indirect_referrers, inputs.links),
    # Models
    "ip-activity-clusters": Command(activity_clusters.cluster_addresses, inputs.hits),
    "ip-traffic-forecast": Command(forecast.forecast_next_day, inputs.hits),
    "robot-ip-classifier": Command(
        robots.train_robot_classifier,
        inputs.hits,
        {"labels": inputs.table("ip_labels")},
    ),
    "score-addresses": Command(robots.score_addresses, inputs.hits),
    "text-topic-classifier": Command(
        topic_classifier.train_topic_classifier,
        inputs.lines,
        {"labels": inputs.table("text_labels")},
    ),
    "classify-texts": Command(topic_classifier.classify_texts, inputs.lines),
    "text-topic-model": Command(themes.discover_themes, inputs.lines),
    "pair-link-suggestions": Command(link_suggestions.suggest_links, inputs.links),
}
