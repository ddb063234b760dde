"""Model fitting and optimisation: factors, volatility models, proxies, hedges and classifiers."""
