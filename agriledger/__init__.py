"""Spark jobs for the ledgers and reports of a network of franchised farm-service hubs."""
