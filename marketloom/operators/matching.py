"""Match financial statement lines to concepts by embedding similarity, regardless of each company's wording.

Every step is keyed by filing, so no group is larger than a single input row and frequent wordings
or tickers cannot cause skew.
"""

import math
from datetime import date

from pyspark.sql import DataFrame

from marketloom.operators import shortlists
from marketloom.operators.embeddings import (
    Encoder,
    encode_phrases,
    cosine_similarity_column,
)
from marketloom.operators.shortlists import (
    SIMILARITY_ORDER_SQL,
    BroadcastConcepts,
    PartitionedConcepts,
)
from marketloom.operators.statements import (
    FILING_COLUMNS,
    STATEMENT_KEY,
    count_statement_tasks,
    explode_headings,
    split_statements,
)
from marketloom.settings import FILINGS_START_DATE
from marketloom.sources.scratch import collect_if_small

# Headings are compared with this phrase to identify a statement's description column.
DESCRIPTION_PHRASE = "concept or details or description"
SHARES = "shares_outstanding"
SHORTLIST_SIZE = 3
# Small enough that a task's lines, paired with a dozen concepts, still sort in memory.
FILINGS_PER_TASK = 4000


class LineMatcher:
    """Matches statement lines to the concepts of a (concept, statement, phrase) table of any size.

    If `encoder` only covers lines and phrases, pass a `heading_encoder` to identify description columns.
    """

    def __init__(
        self,
        concepts: DataFrame,
        encoder: Encoder,
        since: date = FILINGS_START_DATE,
        heading_encoder: Encoder | None = None,
    ) -> None:
        spark = concepts.sparkSession
        self._encoder = encoder
        self._heading_encoder = heading_encoder or encoder
        self._since = since
        concepts = concepts.select("concept", "statement", "phrase")
        collected = collect_if_small(concepts, shortlists.CONCEPTS_PER_BLOCK)
        if collected is None:
            self._description_vector = encode_phrases(
                spark, [DESCRIPTION_PHRASE], self._heading_encoder
            )
            self._concepts = PartitionedConcepts(concepts, encoder)
        elif heading_encoder:
            self._description_vector = encode_phrases(
                spark, [DESCRIPTION_PHRASE], heading_encoder
            )
            self._concepts = BroadcastConcepts(
                collected,
                encode_phrases(spark, collected["phrase"].to_pylist(), encoder),
            )
        else:
            vectors = encode_phrases(
                spark, [DESCRIPTION_PHRASE, *collected["phrase"].to_pylist()], encoder
            )
            self._description_vector = vectors[:1]
            self._concepts = BroadcastConcepts(collected, vectors[1:])

    def description_columns(self, filings: DataFrame) -> DataFrame:
        """Select each statement's heading, if any, most similar to `DESCRIPTION_PHRASE`. Ties go to the first column."""
        headings = self._heading_encoder(
            explode_headings(filings, self._since), "heading"
        )
        scored = headings.withColumn(
            "similarity", cosine_similarity_column(self._description_vector)[0]
        )
        scored = scored.repartition(count_statement_tasks(filings), *STATEMENT_KEY)
        rank_expr = f"row_number() OVER (PARTITION BY filing_id, statement ORDER BY {SIMILARITY_ORDER_SQL}, column_no)"
        ranked = scored.selectExpr(
            *STATEMENT_KEY,
            "column_no",
            "heading",
            "similarity",
            f"{rank_expr} AS place",
        )
        return ranked.where("place = 1").drop("place")

    def described_lines(self, filings: DataFrame) -> DataFrame:
        """Return each line with the `line_text` used for matching and the `value_text` of its first cell.

        A statement without lines produces one row with a null `line_no`, so that no filing is dropped.
        """
        columns = (
            self.description_columns(filings)
            .select(*STATEMENT_KEY, "column_no")
            .hint("merge")
        )
        statements = split_statements(filings, self._since, self._concepts.statements)
        statements = statements.join(columns, STATEMENT_KEY, "left")
        lines = statements.selectExpr(
            *FILING_COLUMNS,
            "statement",
            "column_no",
            "posexplode_outer(lines) AS (line_no, line)",
        )
        return lines.selectExpr(
            *FILING_COLUMNS,
            "statement",
            "line_no",
            "line.label",
            "line.reviewed",
            """concat('(index=', line_no, ', label=', coalesce(line.label, ''),
                      '); Description=', coalesce(get(line.cells, column_no), '')) AS line_text""",
            "if(column_no IS NULL, NULL, get(line.cells, 0)) AS value_text",
        )

    def candidates(self, filings: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
        """Return, per filing and concept, the `size` most similar lines in the concept's statement, ranked by `place`.

        A pair with no lines keeps one row with a null `line_no`. Triggers a count of `filings` to size the tasks.
        """
        return self.rank(
            self.described_lines(filings),
            size,
            math.ceil(filings.count() / FILINGS_PER_TASK),
        )

    def rank(
        self, described_lines: DataFrame, size: int = SHORTLIST_SIZE, tasks: int = 1
    ) -> DataFrame:
        """Return the same result as `candidates`, starting from the output of `described_lines`."""
        return self._concepts.best_lines(
            self._encoder(described_lines, "line_text"), size, tasks
        )


def filter_shortlisted_lines(candidates: DataFrame) -> DataFrame:
    """Drop placeholder candidates, which have a null `line_no`."""
    return candidates.where("line_no IS NOT NULL")
