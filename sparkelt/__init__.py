"""sparkelt: warehouse-style ELT jobs built from Spark's DataFrame, SQL and Structured Streaming APIs.

Staged files are loaded once with validation and rejected-row handling; change logs feed merges,
slowly changing dimensions, as-of reads and incrementally refreshed summaries; masking, sampling,
layout and usage reports round out the warehouse workflow.
"""

__version__ = "0.1.0"
