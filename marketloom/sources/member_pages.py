"""Parse index constituents from the first HTML table of saved web pages."""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, StringType

# Headings of the two columns to extract.
TICKER_HEADING = "Symbol"
SECTOR_HEADING = "GICS Sector"

# Matches the rest of an opening tag. A quoted attribute value may contain '>'.
_ATTRIBUTES = r'(?:[^>=]++|=\s*+"[^"]*+"|=\s*+\x27[^\x27]*+\x27|=)*+>'
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}"
_WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"


def _element_pattern(tag: str) -> str:
    return rf"r'(?is)<{tag}(?=[\s/>]){_ATTRIBUTES}(.*?)</{tag}\s*>'"


def _extract_cells(row: str) -> str:
    return f"regexp_extract_all({row}, {_element_pattern('t[hd]')})"


def _strip_tags(cells: str) -> str:
    return f"transform({cells}, cell -> regexp_replace(cell, r'{_ANY_TAG}', ''))"


@arrow_udf(ArrayType(StringType()))
def _unescape_entities(cell_lists: pa.Array) -> pa.Array:
    """Decode HTML entities such as '&amp;'. Only distinct cells containing '&' are converted to Python strings."""
    cells = cell_lists.values
    escaped = cells.filter(pc.match_substring(cells, "&")).unique()
    decoded = pa.array(map(html.unescape, escaped.to_pylist()), cells.type)
    return pa.ListArray.from_arrays(
        cell_lists.offsets,
        pc.coalesce(decoded.take(pc.index_in(cells, escaped)), cells),
    )


def _with_clean_text(df: DataFrame, **cell_lists: str) -> DataFrame:
    """Add array columns of plain-text cells with normalized whitespace. Empty cells become null."""
    normalize_cell = (
        rf"cell -> nullif(trim(regexp_replace(cell, r'{_WHITE_SPACE}', ' ')), '')"
    )
    decoded = df.withColumns(
        {
            name: _unescape_entities(expr(_strip_tags(cells)))
            for name, cells in cell_lists.items()
        }
    )
    return decoded.withColumns(
        {name: expr(f"transform({name}, {normalize_cell})") for name in cell_lists}
    )


def parse_member_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its parsed `members` and a failure `reason` if none were found."""
    page_columns = [name for name in pages.columns if name != "html"]
    first_table = f"regexp_extract(html, {_element_pattern('table')})"
    table_rows = pages.selectExpr(
        *page_columns,
        "html IS NULL AS no_html",
        f"regexp_extract_all({first_table}, {_element_pattern('tr')}) AS rows",
    )
    parsed_tables = _with_clean_text(
        table_rows, headings=_extract_cells("get(rows, 0)")
    ).selectExpr(
        *page_columns,
        "no_html",
        "size(rows) = 0 AS no_table",
        f"int(array_position(headings, '{TICKER_HEADING}')) - 1 AS ticker_column",
        f"int(array_position(headings, '{SECTOR_HEADING}')) - 1 AS sector_column",
        f"transform(slice(rows, 2, size(rows)), line -> {_extract_cells('line')}) AS body",
    )
    cleaned_cells = _with_clean_text(
        parsed_tables,
        tickers="transform(body, line -> get(line, ticker_column))",
        sectors="transform(body, line -> get(line, sector_column))",
    )
    members = cleaned_cells.selectExpr(
        "*",
        """filter(
               transform(tickers, (ticker, row_no) ->
                   named_struct('row_no', row_no, 'ticker', ticker, 'sector', sectors[row_no])),
               member -> member.ticker IS NOT NULL AND sector_column >= 0) AS members""",
    )
    return members.selectExpr(
        *page_columns,
        "members",
        """CASE WHEN no_html THEN 'no_html'
                WHEN no_table THEN 'no_table'
                WHEN least(ticker_column, sector_column) < 0 THEN 'heading_missing'
                WHEN size(members) = 0 THEN 'no_members' END AS reason""",
    )
