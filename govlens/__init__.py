"""govlens: governance analytics for a data estate, built on Spark DataFrames.

The library reads exports of a warehouse's catalog, security and audit views
(tables, columns, policy attachments, grants, access history, lineage, loads,
classifications, tags, metric attachments) plus governed tables themselves,
and computes what a governance team needs: personal-data discovery, policy and
documentation coverage, privilege and access audits, lineage walks,
data-quality metrics, masking, and a 0-100 score per database and schema
with a history and a ranked list of fixes.

Every operator is a ``DataFrame -> DataFrame`` transformation; nothing is
collected to the driver except small plan-shaping lists.
"""

__version__ = "0.1.0"
