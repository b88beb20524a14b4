"""graphloom: property graphs to Compressed Sparse Row tables, and back, on
Apache Spark.

Start with :func:`graphloom.operators.csr.to_csr` (build),
:func:`graphloom.sinks.csr_writer.write_csr` (store),
:func:`graphloom.sources.csr_store.read_csr` and
:func:`graphloom.operators.decode.from_csr` (read back), or with the
ready-made jobs in :mod:`graphloom.plans`.
"""

__version__ = "0.1.0"
