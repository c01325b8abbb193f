"""Input tables, text file formats and text reports."""
