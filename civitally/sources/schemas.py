"""Explicit schemas for inputs that arrive without a reliable one: streamed files and JSON records."""

CUBE_RECORDS = """
    system_name string, ym string, district string, gender string, service string, payment string,
    status string, apps bigint, rev decimal(15,2)
"""

APPLICATION_HISTORIES = """
    id bigint, source_db string, application_id bigint, status_id bigint, created_at timestamp_ntz,
    updated_at timestamp_ntz, to_department_id bigint, to_department_title string
"""

VOUCHERS = """
    id bigint, source_db string, application_id bigint, total_amount decimal(15,2), payment_date date,
    voucher_payment_status string, payment_mode string, payment_nature string, created_at timestamp_ntz
"""

VEHICLE_APPLICATIONS = """
    id bigint, user_id bigint, service_id bigint, service_type_id bigint, vehicle_id bigint, district_id bigint,
    created_at timestamp_ntz, applicant_name string, father_name string, cnic string, contact string,
    gender_id int, current_address string, dob date, permanent_address string
"""

DRIVING_LICENSES = """
    id bigint, previous_id bigint, applicant_name string, cnic string, contact string, gender_id int, dob string,
    address string, district_name string, license_type string, status string, licensing_fee decimal(15,2),
    is_paid boolean, validity_years string, test_score double, is_fit binary, photo_digest binary,
    remarks string, applied_date date, issued_date date, updated_at timestamp_ntz
"""
