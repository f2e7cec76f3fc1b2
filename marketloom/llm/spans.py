"""Column expressions for arrays of text spans. Offsets are 0-based code point positions with exclusive ends."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    concat,
    decode,
    element_at,
    encode,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so n elements take log n passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return let(
        _encode_utf32(text),
        lambda utf32: transform(
            spans, lambda span: _slice_utf32(utf32, span["start"], span["end"])
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the spans, which must be sorted by start. Overlapping spans are merged and use the first's replacement."""

    def rewrite(bindings: Column) -> Column:
        sorted_spans = bindings["spans"]
        max_ends = bindings["reach"]
        utf32 = bindings["wide"]

        def replace_span(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(
                    _slice_utf32(utf32, max_ends[i], span["start"]), replacement(span)
                ),
            )

        suffix = _slice_utf32(
            utf32, element_at(max_ends, -1), (length(utf32) / 4).cast("int")
        )
        return concat(array_join(transform(sorted_spans, replace_span), ""), suffix)

    def rewrite_if_needed(sorted_spans: Column) -> Column:
        bindings = struct(
            sorted_spans.alias("spans"),
            running_max_end(sorted_spans).alias("reach"),
            _encode_utf32(text).alias("wide"),
        )
        return when(array_size(sorted_spans) > 0, let(bindings, rewrite)).otherwise(
            text
        )

    return let(spans, rewrite_if_needed)


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32, so a substring can be located without scanning from the start of the text."""
    return encode(make_valid_utf8(text), "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading BOM, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
