"""Sources: file reads, the landing area and Hadoop file-system helpers."""
