FROM (VALUES
    ('history_ckd', '^585', '^N18'),
    ('history_diabetes', '^250', '^(E08|E09|E10|E11|E13)'),
    ('history_chf', '^428', '^I50'),
    ('history_hypertension', '^40[1-5]', '^I1[0-5]'),
    ('history_sepsis', '^(038|99591|99592)', '^(A40|A41|R652)'),
    ('history_liver_disease', '^571', '^K7[0-6]')
) patterns(flag, icd9, icd10) -- The ICD-9 and ICD-10 code prefixes of each comorbidity flag.
