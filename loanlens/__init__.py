"""loanlens: loan-intake analytics as Spark DataFrame jobs.

Every job is a ``DataFrame -> DataFrame`` transformation over whole tables
(cases, documents, extracted fields, reviews, status writes, audit events and
platform logs). Batch reports live in :mod:`loanlens.plans`, reusable building
blocks in :mod:`loanlens.operators`, column expressions in
:mod:`loanlens.functions`, readers and writers in :mod:`loanlens.sources` and
the continuous jobs in :mod:`loanlens.streaming`.
"""

__version__ = "0.1.0"
