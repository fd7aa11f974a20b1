SELECT unnest([
    'Admixed', 'African', 'Asian', 'European', 'Greater Middle Eastern',
    'Hispanic or Latin American', 'Native American', 'Oceanian', 'Aboriginal Australian',
    'Undefined'
]) AS descent
