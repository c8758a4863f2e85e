"""Readers of the working-set tables and report documents, and writers of snapshots."""
