"""Spark library for labelled multivariate time series.

A sample is one labelled matrix of eight weekly metrics by eight weeks
(``values[feature][week]``).  The library ingests and repairs such samples,
augments them with reproducible noise and trends, splits and samples them,
scores, fits and explains a one-layer recurrent classifier across a cluster,
and evaluates score tables.  Every operator is a function from DataFrame to
DataFrame; the ``plans`` package composes them into jobs over stored tables.
"""

from seqlens.config import build_session, work_dir

__all__ = ["build_session", "work_dir"]
