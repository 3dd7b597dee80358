"""DataFrame operators.

cleaning       row exclusion, imputation and blanking rules as Column predicates
trajectory     normalising pings, staging vehicle tracks, trips, daily tables, fleet report
refresh        incremental rewrite of recent local dates of the staged table
profiling      column profiles, summary statistics, cardinality, value counts, coverage
ranking        exact order statistics without single-task stages (quantiles, ECDF, ranks)
distributions  histograms, box-plot numbers, kernel density, ECDF against a normal, tiers
correlation    pairwise Pearson correlation over pairwise-complete rows
regression     least squares, fixed effects, polynomial fits, residual diagnostics
resampling     Poisson bootstrap means, intervals and comparisons
reshape        wide/long reshaping, scaling and pivoted grids
"""
