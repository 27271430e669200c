"""Readers and writers: named register tables, stage snapshots, CSV exports, workbook manifests."""
