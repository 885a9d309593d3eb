"""Make Python code that runs inside Spark tasks travel with the task.

Modules holding Arrow batch kernels or pandas UDFs register themselves, so
their functions are pickled by value and Python workers need no copy of this
package installed.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_with_tasks(__name__)


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value that has classes of this package; tasks call the result to get
    it. A plain broadcast would name the classes only, and workers would have to import
    them."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
