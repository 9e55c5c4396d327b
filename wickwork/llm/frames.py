"""DataFrame helpers shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wickwork.session import scoped_conf
from wickwork.sinks.folders import materialize

BLOCK_BYTES = 2 * 2**20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to a value that is computed once per row.

    Otherwise Spark may inline the value's expression into a lambda and evaluate it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names.

    The struct passes through `explode`, so a downstream filter does not recompute it.
    """
    names = df.select(struct_col).schema[0].dataType.names
    packed = df.withColumn(names[0], explode(array(struct_col)))
    return packed.withColumns({name: col(names[0])[name] for name in names})


def apply_in_blocks(
    function: Callable[..., Sequence], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Compute a struct column with an Arrow UDF, in blocks of about `BLOCK_BYTES` of whole texts.

    `function` receives the texts, with nulls as empty strings, followed by the extra columns. It
    returns the values of each field of `schema`.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, chunks = columns[0].fill_null(""), []
        for block in iter_block_slices(texts):
            results = function(texts[block], *(column[block] for column in columns[1:]))
            arrays = [
                pa.array(result, field.type) for result, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, struct_type)(make_valid_utf8(text), *extra_cols)


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about `size` bytes each, to bound a task's working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_points = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    bounds = [0, *split_points.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage, clean up its shuffle files and read it back."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_conf(df.sparkSession, cleanup_conf):
        return materialize(df)


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model with its code in `df`'s session, so executors need not install it."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def join_by_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` on `doc_id`, replacing columns of the same names.

    Rows with a null join key bypass the shuffle, where they would skew a single partition.
    """
    docs = docs.drop(*(name for name in results.columns if name != "doc_id"))
    has_id = col("doc_id").isNotNull()
    joined = docs.where(has_id).join(results, "doc_id", "left")
    return docs.where(~has_id).unionByName(joined, allowMissingColumns=True)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text`, with null text as empty and invalid UTF-8 as U+FFFD."""
    text = coalesce(make_valid_utf8("text"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


class _PickleByValue:
    """Wrapper that unpickles as the model. A plain broadcast pickles classes only by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
