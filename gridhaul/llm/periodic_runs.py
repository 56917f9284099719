"""Detect and collapse periodic word repetitions, which are common in generated text.

A run is a span of words whose smallest period repeats several times and that cannot be extended
in either direction. No shuffle is needed: each task compresses a few megabytes of text into one
grammar (`kernels.recompression`) and uses it to extend candidates from a harmonic grid
(`kernels.runs`). Words are compared exactly, so hash collisions cannot affect the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, make_valid_utf8, when

from gridhaul.llm.frames import map_slices, select_texts
from gridhaul.llm.kernels.arrays import Ragged, split_words
from gridhaul.llm.kernels.runs import Periodicity

RUN_FIELDS = ["start", "length", "period"]
RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " n_dropped long, collapsed string"
)


def find_runs(docs: DataFrame, periodicity: Periodicity = Periodicity()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` for each row.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. ``runs`` lists
    ``start``, ``length`` and ``period``, sorted by start and then period; runs may overlap or nest.
    ``collapsed`` drops the words after each run's first period and joins the rest with one space.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``. There is no limit
    on text length or period, and invalid UTF-8 bytes are replaced with U+FFFD. Duplicate rows and
    null ids are processed normally, other columns are dropped, and empty input produces no rows.
    """

    def find_batch_runs(batch: pa.RecordBatch) -> dict:
        words, codes = split_words(batch["text"])
        runs = periodicity.runs(codes)
        run_offsets = np.searchsorted(runs.starts, codes.offsets)
        starts = runs.starts - np.repeat(codes.offsets[:-1], np.diff(run_offsets))
        fields = [starts, runs.ends - runs.starts, runs.periods]
        retained_codes = codes.where(~runs.repeats(len(codes.values)))
        retained_words = Ragged(
            words.take(retained_codes.values), retained_codes.offsets
        ).to_lists()
        return {
            "doc_id": batch["doc_id"],
            "n_words": codes.lengths,
            "runs": Ragged(
                pa.StructArray.from_arrays(fields, RUN_FIELDS), run_offsets
            ).to_lists(),
            "n_dropped": codes.lengths - retained_codes.lengths,
            "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        }

    return map_slices(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        find_batch_runs,
        RESULT_SCHEMA,
    )


def max_exponent_run(runs: Column | str = "runs") -> Column:
    """Return the run with the largest exponent (length / period), or null if there are no runs.

    Exponents are compared exactly, and ties go to the first run.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_larger_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_larger_exponent, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)
