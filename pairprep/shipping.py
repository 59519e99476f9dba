"""Ship worker-side Python with the tasks that run it.

Modules whose functions run inside Spark tasks (pandas UDFs, grouped-map
functions) register here, so their functions are serialized by value and
executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class Shared:
    """What ``build`` makes of a definition, made once in each Python process.

    Only the definition is broadcast, so it has to be of a type that needs no
    module of this package: text, numbers or an array.
    """

    def __init__(self, spark, build, definition):
        self.build = build
        self.sent = spark.sparkContext.broadcast({"definition": definition})

    @property
    def value(self):
        known = self.sent.value
        if "built" not in known:
            known["built"] = self.build(known["definition"])
        return known["built"]


ship_by_value(__name__)
