"""The movie-catalog configuration of the operators: named queries and whole jobs.

* ``raw_catalog``   - profiles and single cleaning steps over the raw catalog.
* ``clean_catalog`` - analytics over the clean catalog, the tables behind the charts.
* ``deliveries``    - parsing and deduplicating delivered CSV files.
* ``cleaning``      - the declarative cleaning specification and the whole cleaning job.
* ``jobs``          - the batch job, the job from delivered files and the analysis job.
"""
