"""End-to-end jobs: collect pages, load the lake, build the marts."""
