-- The phrases that say what kind of facility it is rather than which, in the order they are deleted.
SELECT [
    'COMMUNITY HOSPITAL', 'CENTER', 'CTR', 'MEDICAL', 'MEDICAL CENTER', 'REGIONAL CENTER', 'HOSPITAL COMPANY',
    'HOSPITAL CENTER', 'COMMUNITY', 'HSP', 'HEALTH CENTER', 'HEALTH CTR'
]
