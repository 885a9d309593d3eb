"""Wallet credit scoring on Spark.

Lending-protocol transaction documents become typed ledger rows, one
behavioural feature row per wallet, clusters (K-means, density, Gaussian
mixture) and a credit score from 0 to 1000 per wallet.
"""

__version__ = "0.1.0"
