"""DataFrame-to-DataFrame operators over the cleaned retail star."""
