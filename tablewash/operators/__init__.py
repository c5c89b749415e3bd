"""Schema-independent ``DataFrame -> DataFrame`` operators.

* ``relational`` - projections, filters, ordered deduplication, top-k and first rows.
* ``impute``     - constant fills, casts, date parsing and filling, three imputation stages.
* ``text``       - lowercasing, value sets, name normalisation, ASCII folding, title case, explode.
* ``matching``   - vocabulary matching, top-k similarity self-join, name canonicalisation.
* ``aggregate``  - counts, shares, medians, means, histograms, matching counts.
* ``profile``    - shape, schema, missing values, distinct counts, numeric summaries, audits.
"""

from tablewash.operators import aggregate, impute, matching, profile, relational, text

__all__ = ["aggregate", "impute", "matching", "profile", "relational", "text"]
