"""``DataFrame -> DataFrame`` operators of the pricing book.

* ``cleaning``    staging of policies and claims, quarantine of rejected rows
* ``faults``      fault injection into copies of the raw tables
* ``losses``      claim capping, per-policy totals, the policy base
* ``experience``  burning cost by segment: marts, ``segment_experience``, raw views
* ``analysis``    Pareto, bonus-malus paths, year-on-year movement, outliers
* ``reports``     dashboard figures and diagnostics
* ``quality``     tests and blocking checks
* ``joins``       size-checked broadcast and sorted-position selection
"""
