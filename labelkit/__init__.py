"""labelkit: multi-label text-corpus preparation, evaluation and serving on Spark.

The package turns a raw export of labelled abstracts into deduplicated,
label-encoded, stratified splits; profiles the corpus; tokenizes text;
trains and scores a linear multi-label head; evaluates logits with loss and
macro precision, recall and F1; and classifies request tables and streams.

Layout:

* ``functions``  column expressions (label-list parsing, word counting, losses)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table readers, CSV codecs, checkpoint storage
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming jobs over the request log
"""

from labelkit.constants import CODES

__all__ = ["CODES"]


def _ship_with_tasks() -> None:
    """Send this package's Python functions with each Spark task.

    Pandas UDFs defined here then run on executors that do not have the
    package installed; installing it (or ``--py-files``) works as well.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
