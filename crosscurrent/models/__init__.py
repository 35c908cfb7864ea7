"""NumPy routines that run inside Spark tasks on one series, pair or study at a time.

They implement what Spark expressions cannot, or can only by exploding rows: time-series recursions,
small dense linear solves and matrix products. ``crosscurrent.operators`` selects, aligns,
partitions and combines their inputs.
"""
