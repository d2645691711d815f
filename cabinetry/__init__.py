"""Spark jobs that audit and maintain the operational data of a document-management service."""
