"""DataFrame operators. Each takes and returns DataFrames and adds no action of its own,
except the guards in :mod:`tillroll.operators.quality`, which must count to decide."""
