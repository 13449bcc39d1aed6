"""Readers and writers for table folders, text extracts, model bundles and upserted tables."""
