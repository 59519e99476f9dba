"""pairprep: address-pair feature preparation on Spark.

Raw ``;``-delimited address-pair lines go in; cleaned pairs with a trigram
Sorensen-Dice score for the addresses and a Jaro-Winkler score for the cities
come out, malformed lines go to a dead-letter table, and a family of reports,
audits, models and streaming jobs is built on the same steps.

Layout:

* ``pairprep.functions`` - Column builders (parsing, text cleaning, scores).
* ``pairprep.sources``   - readers and writers (text files, tables, dictionary).
* ``pairprep.operators`` - DataFrame -> DataFrame steps of the feature job.
* ``pairprep.plans``     - whole jobs and reports over a folder of tables.
* ``pairprep.streaming`` - the same work as Structured Streaming queries.
"""

from pairprep.config import HEADER, HEADER_FIELDS, SEPARATOR, WHITESPACE

__all__ = ["HEADER", "HEADER_FIELDS", "SEPARATOR", "WHITESPACE"]
