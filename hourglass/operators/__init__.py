"""Distributed building blocks used by the jobs.

* ``order_stats``  exact ranks, medians and percentiles by range narrowing;
* ``splits``       file-order cuts, contiguous folds, year cohorts, seeded samples;
* ``rows``         dropping rows without a target, labels, trimming, unions;
* ``moments``      per-group moment matrices for linear models;
* ``linear``       least squares, elastic net, logistic regression, scoring;
* ``dictionary``   dense ids, most frequent first;
* ``metrics``      regression, classification and rating error aggregates;
* ``factors``      size-checked broadcasts and top-k matching of factor vectors;
* ``parallel``     spreading under-partitioned inputs before per-row heavy work.
"""
