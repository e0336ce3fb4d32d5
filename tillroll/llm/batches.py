"""Running Python text functions over whole tables in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Characters handed to a text function at once, so that its arrays stay in the processor's
# cache; a longer single text goes alone.
CHARS_PER_CALL = 300_000


def groups_by_size(sizes: Sequence[int], limit: int = CHARS_PER_CALL) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of ``sizes`` whose sum stays under ``limit``, or that
    hold one larger size."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def groups_by_length(texts: Sequence[str], limit: int = CHARS_PER_CALL) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of ``texts`` whose summed length stays under
    ``limit``, or that hold one longer text."""
    return groups_by_size([len(t) for t in texts], limit)


def map_texts(
    docs: DataFrame,
    columns: Sequence[str],
    text_column: str,
    schema: str,
    make: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
) -> DataFrame:
    """``columns`` of ``docs`` followed by what a text function gives for each text.

    ``make`` runs once per task and returns the function; that one gets a list of whole
    texts (null as an empty one) and returns one sequence for each field of ``schema``, which is given as DDL.
    Other columns of ``docs`` are neither read nor returned, so their names can't clash.
    """
    kept = docs.select(*columns, F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    out = StructType([*kept.schema.fields[:-1], *StructType.fromDDL(schema).fields])
    arrow_schema = to_arrow_schema(out)
    added = [arrow_schema.field(i).type for i in range(len(columns), len(arrow_schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, end in groups_by_size(pc.binary_length(texts).to_pylist()):
                made = function(texts.slice(start, end - start).to_pylist())
                old = [c.slice(start, end - start) for c in batch.columns[:-1]]
                new = [pa.array(values, kind) for values, kind in zip(made, added, strict=True)]
                yield pa.RecordBatch.from_arrays([*old, *new], names=arrow_schema.names)

    return kept.mapInArrow(run, out)
