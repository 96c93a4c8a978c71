"""The warehouse's table builds, checks, reports and jobs as DataFrame plans."""
