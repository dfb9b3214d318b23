"""An exact Jaccard similarity join on word shingles.

`shingles` converts texts to shingle sets, `neighbourhoods` groups them into candidate blocks, and
`tiles` compares the sets in each block by size band, bitmap signature and exact intersection.
"""

from cohortmill.llm.jaccard.join import drop_near_duplicates, link_similar

__all__ = ["drop_near_duplicates", "link_similar"]
