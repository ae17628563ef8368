"""Models that infer missing registry data: levels, occupations, employment rates, training offers and topics.

The train/test split is a deterministic function of the key, so runs are reproducible. Each
supervised job logs its score on the held-out rows alongside that of a naive baseline.
"""
