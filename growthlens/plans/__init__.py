"""Compositions of operators into the star-schema build, reports and refresh jobs."""
