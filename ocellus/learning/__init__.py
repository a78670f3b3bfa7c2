"""Machine learning models trained on the retail chain's historical data.

Each job trains on one subset of the data, scores another, and publishes the model, its predictions
and its evaluation metrics to the warehouse at ``output``.
"""
