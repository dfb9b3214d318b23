"""Web archives (WARC 1.1) with revisit records, segmented records and chunked HTTP bodies.

`records` handles serialization and parsing; `writing` and `reading` contain the Spark jobs.
"""

from cohortmill.llm.warc.reading import read_records, resolve_revisits
from cohortmill.llm.warc.writing import write_archives

__all__ = ["read_records", "resolve_revisits", "write_archives"]
