"""Select PII spans and redact them from the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.pii.candidates import PII_TYPES, find_candidate_spans
from linetally.llm.pii.expressions import let, prefix_scan
from linetally.llm.pii.model import SpanModel, default_span_model
from linetally.llm.support.columns import IntermediateColumns, sanitize_text


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, in which each span is replaced with a placeholder such as ``[EMAIL]``.

    Each span is ``(kind, start, end, certain)``, with end-exclusive code point offsets. Spans are sorted by start, then
    in ``PII_TYPES`` order. Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers
    are ``certain`` and always included; the model selects the rest. Overlapping spans are merged into the placeholder
    of the first span. Null text yields no spans and stays null.
    """
    model = model or default_span_model(docs.sparkSession)
    intermediates = IntermediateColumns(docs)
    text = intermediates.let(sanitize_text("text"))
    candidates_col = intermediates.name(find_candidate_spans(text))
    scores = F.expr(f"transform({candidates_col}, span -> {model.score_sql})")

    def classify_span(span: Column, score: Column) -> Column:
        is_certain = span["certain"] & span["well_formed"]
        location = F.struct(
            *[
                span[name].alias(name)
                for name in ("start", "kind", "end", "start_byte", "end_byte")
            ]
        )
        is_pii = is_certain | (score >= F.lit(list(model.thresholds))[span["kind"]])
        return F.when(
            is_pii, F.struct(location.alias("place"), (~is_certain).alias("by_model"))
        )

    pii_spans = intermediates.let(
        F.sort_array(F.array_compact(F.zip_with(candidates_col, scores, classify_span)))
    )
    # Deduplicate spans found by multiple generators. A certain span sorts first, so it takes precedence.
    unique_spans = intermediates.let(
        F.filter(
            pii_spans,
            lambda span, index: ~span.place.eqNullSafe(
                F.get(pii_spans, index - 1).place
            ),
        )
    )
    redacted = F.when(
        F.size(unique_spans) > 0,
        let(unique_spans["place"], lambda locations: _redact_spans(text, locations)),
    )
    return intermediates.finish(
        spans=F.transform(unique_spans, _to_output_span),
        redacted_text=F.coalesce(redacted, "text"),
    )


def _to_output_span(span: Column) -> Column:
    location = span["place"]
    return F.struct(
        F.lit(list(PII_TYPES))[location["kind"]].alias("kind"),
        location["start"].alias("start"),
        location["end"].alias("end"),
        (~span["by_model"]).alias("certain"),
    )


def _redact_spans(text: Column, locations: Column) -> Column:
    """Replace spans with placeholders. Slices by byte offset because indexing by code point requires a linear scan."""
    placeholders = F.lit([f"[{pii_type.upper()}]" for pii_type in PII_TYPES])

    def build_redacted_text(text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substr(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def build_chunk(location: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                location.start_byte >= previous_end,
                F.concat(
                    slice_text(previous_end, location.start_byte),
                    placeholders[location.kind],
                ),
            )

        return F.concat(
            F.array_join(F.transform(locations, build_chunk), ""),
            slice_text(F.array_max(max_ends), F.length(text_bytes)),
        )

    running_max_ends = prefix_scan(locations["end_byte"], F.greatest)
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            running_max_ends, lambda max_ends: build_redacted_text(text_bytes, max_ends)
        ),
    )
