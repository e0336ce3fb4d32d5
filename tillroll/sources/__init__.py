"""Readers for the delivered feed, the country code text and the warehouse tables."""
