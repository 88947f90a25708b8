"""Test suite for the library."""

import os

# Tests run concurrently, so limit NumPy to one thread, as in Spark tasks.
os.environ.setdefault("OMP_NUM_THREADS", "1")
