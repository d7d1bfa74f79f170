"""Predictive models built on recency, frequency and monetary (RFM) features."""
