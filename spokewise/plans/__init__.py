"""Query plan utilities for balanced, fault-tolerant jobs: staging, skew joins, ranking and iteration."""
